"""feedtally: batch and streaming reports over dated record feeds on Spark."""
