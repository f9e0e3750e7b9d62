"""Report plans for the dose, registration and reservation feeds, and the refresh jobs."""
