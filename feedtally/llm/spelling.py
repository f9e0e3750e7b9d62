"""A lexicon trie walked by Levenshtein automata."""

from __future__ import annotations

from collections.abc import Iterable

MOST_STATES = 200_000


class FuzzyLexicon:
    """Finds the lexicon terms that a word spells, exactly or with one edit.

    ``terms`` holds ``(term, is_stem, weight)``; a stem also matches at the start of longer words.
    Terms of at least ``fuzzy_from`` letters and a weight of at least ``fuzzy_weight``, whatever the
    others weigh, also match with one letter added, left out or replaced. Stems need one letter more
    for that, as they match many more words.
    The trie and the automata of all terms are walked together: a state is the set of trie nodes
    that the letters read so far can have reached, with the edits made. States are worked out when
    first met and kept, so a word costs one lookup a letter.
    """

    def __init__(self, terms: Iterable[tuple[str, bool, float]], fuzzy_from: int = 5, fuzzy_weight: float = 0.0):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[bool, float]] = {}
        self.fuzzy: set[int] = set()
        self.edited: set[int] = set()
        for term, stem, weight in terms:
            node, path = 0, [0]
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                path.append(node)
            self.ends[node] = (stem, max(weight, self.ends.get(node, (stem, weight))[1]))
            if len(term) >= fuzzy_from + stem and weight >= fuzzy_weight:
                self.fuzzy.update(path)
                self.edited.add(node)
        self._clear()

    def _clear(self) -> None:
        self.states: list[frozenset[tuple[int, int]]] = []
        self.names: dict[frozenset[tuple[int, int]], int] = {}
        self.steps: list[dict[str, int]] = []
        self.whole: list[tuple[float, float]] = []
        self.stems: list[tuple[float, float]] = []
        self.start = self._name({(0, 0)})

    def _name(self, reached: set[tuple[int, int]]) -> int:
        reached |= {(below, 1) for node, edits in reached if not edits for below in self.children[node].values() if below in self.fuzzy}
        state = frozenset(x for x in reached if not x[1] or (x[0], 0) not in reached)
        if state not in self.names:
            self.names[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            best = {True: [0.0, 0.0], False: [0.0, 0.0]}
            for node, edits in state:
                if node in self.ends and (not edits or node in self.edited):
                    stem, weight = self.ends[node]
                    for kind in {False, stem}:
                        best[kind][edits] = max(best[kind][edits], weight)
            self.whole.append(tuple(best[False]))
            self.stems.append(tuple(best[True]))
        return self.names[state]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                below = self.children[node][letter]
                if not edits or below in self.fuzzy:
                    reached.add((below, edits))
            if not edits and node in self.fuzzy:
                reached.add((node, 1))
                reached.update((below, 1) for below in self.children[node].values() if below in self.fuzzy)
        self.steps[state][letter] = found = self._name(reached)
        return found

    def match(self, word: str) -> tuple[float, float]:
        """The largest weight of a term spelt exactly and of one spelt with an edit; 0 for none."""
        if len(self.states) > MOST_STATES:
            self._clear()
        state, exact, edited = self.start, 0.0, 0.0
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            one, two = self.stems[state]
            if one > exact:
                exact = one
            if two > edited:
                edited = two
            if not self.states[state]:
                return exact, edited
        one, two = self.whole[state]
        return max(exact, one), max(edited, two)
