"""A generalised suffix automaton over words, based on Blumer et al. (1985)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches any contiguous word sequence in the indexed items and detects their n-gram windows.

    Each item is a ``(name, words, window_size)`` tuple. State 0 represents the empty sequence.
    """

    def __init__(self, items: Sequence[tuple[object, Sequence[bytes], int]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._shortest = min((window_size for _, _, window_size in items), default=1)
        self._windows: dict[int, dict[int, set]] = {}
        for item in items:
            self._mark_windows(*item)
        # For each state, the nearest suffix-link ancestor (or itself) at which a window ends.
        self._marked = [0] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            is_marked = state in self._windows
            self._marked[state] = (
                state if is_marked else self._marked[self._links[state]]
            )

    def scan(self, words: Iterable[bytes]) -> tuple[int, list[tuple[int, int]], set]:
        """Return the longest match length, word ranges of matched windows, and their item names."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        min_window_size = self._shortest
        state = match_length = max_match_length = 0
        spans, matched_windows = [], set()
        for stop, word in enumerate(words, 1):
            if word not in transitions[0]:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length > max_match_length:
                max_match_length = match_length
            if match_length >= min_window_size:
                for end_state, size in self._windows_ending(state, match_length):
                    spans.append((stop - size, stop))
                    matched_windows.add((end_state, size))
        return (
            max_match_length,
            spans,
            set().union(
                *(self._windows[end_state][size] for end_state, size in matched_windows)
            ),
        )

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        while state := self._marked[state]:
            yield from (
                (state, size) for size in self._windows[state] if size <= match_length
            )
            state = self._links[state]

    def _mark_windows(
        self, name: object, words: Sequence[bytes], window_size: int
    ) -> None:
        state = 0
        for stop, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= window_size:
                state = self._links[state]
            if stop >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    name
                )

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        Clones the transition's target state if necessary.
        """
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._links) - 1
