"""Deterministic finite automaton (DFA) built from a list of BPE merges.

Transitions are labelled with tokens, and the DFA accepts exactly the token sequences that byte-pair encoding can
produce. A word's encoding is therefore the unique path whose labels concatenate to that word. The construction follows
Berglund, Martens and van der Merwe 2024, "Constructing a BPE tokenization DFA".
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence

NO_TOKEN = -1


def compile_merges(
    base_tokens: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
) -> dict:
    """Build the ``Automaton`` tables from base token strings and ``(left, right, merged)`` ids in rank order.

    The DFA starts as one state with a self-loop per base token. For each merge, wherever a ``left`` transition is
    followed by a ``right`` transition, a ``merged`` transition is added to span both, and the ``left`` transitions are
    redirected to a copy of their target that disallows ``right``. Transitions with the same label always share a
    target, so a state is fully described by its disallowed tokens. A state that disallows a token also disallows later
    tokens that start with it. Table columns are ordered to make these adjacent, so each state is stored as a short list
    of disallowed ranges instead of one cell per token.
    """
    vocab_size = 1 + max([*base_tokens, *(merged for _, _, merged in merges)])
    columns_needed = [1] * vocab_size
    for left, _, merged in reversed(merges):
        columns_needed[left] += columns_needed[merged]
    # Each token reserves columns [first_free, end): the last for itself, the rest for later tokens that start with it.
    first_free = [0] * vocab_size
    end = [0] * vocab_size
    n_allocated = 0
    for token in base_tokens:
        first_free[token], end[token] = n_allocated, n_allocated + columns_needed[token]
        n_allocated = end[token]

    spellings = dict(base_tokens)
    defined = set(base_tokens)
    targets = [array("i")] * vocab_size
    for left, right, merged in merges:
        if left not in defined or right not in defined or merged in defined:
            raise ValueError("every merge must make a new token out of earlier ones")
        defined.add(merged)
        if left not in spellings or right not in spellings:
            continue
        disallowed = targets[left]
        index = bisect_right(disallowed, end[right] - 1)
        if index % 2 == 0:
            spellings[merged], targets[merged] = (
                spellings[left] + spellings[right],
                targets[right],
            )
            targets[left] = (
                disallowed[:index]
                + array("i", (first_free[right], end[right]))
                + disallowed[index:]
            )
            first_free[merged], end[merged] = (
                first_free[left],
                first_free[left] + columns_needed[merged],
            )
            first_free[left] = end[merged]
    return {
        "spellings": spellings,
        "columns": [column - 1 for column in end],
        "targets": targets,
    }


class Automaton:
    """Tokenizes words using the compiled DFA tables.

    ``targets[token]`` is the token's target state, stored as the sorted bounds of its disallowed column ranges.
    """

    def __init__(
        self,
        spellings: Mapping[int, str],
        columns: Sequence[int],
        targets: Sequence[array],
    ) -> None:
        self._columns, self._targets = columns, targets
        self._lengths = [len(spellings.get(token, "")) for token in range(len(columns))]
        self._longest_label: dict[str, int] = {}
        self._next_shorter = [NO_TOKEN] * len(columns)
        for token, spelling in sorted(spellings.items(), key=lambda item: len(item[1])):
            prefix_token = NO_TOKEN
            for stop in range(1, len(spelling)):
                prefix_token = self._longest_label.setdefault(
                    spelling[:stop], prefix_token
                )
            self._longest_label[spelling], self._next_shorter[token] = (
                token,
                prefix_token,
            )

    def path(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Tries the longest match first and backtracks on failure. No two paths match the same prefix, so no position is
        visited twice and the runtime is linear in the word length.
        """
        columns = self._columns
        targets = self._targets
        lengths = self._lengths
        longest_label = self._longest_label.get
        next_shorter = self._next_shorter
        tokens: list[int] = []
        disallowed: Sequence[int] = ()
        position, word_length = 0, len(word)
        while position < word_length:
            token = NO_TOKEN
            for stop in range(position + 1, word_length + 1):
                if (candidate := longest_label(word[position:stop])) is None:
                    break
                token = candidate
            while token == NO_TOKEN or bisect_right(disallowed, columns[token]) & 1:
                if token == NO_TOKEN:
                    token = tokens.pop()
                    position -= lengths[token]
                    disallowed = targets[tokens[-1]] if tokens else ()
                token = next_shorter[token]
            tokens.append(token)
            position += lengths[token]
            disallowed = targets[token]
        return tokens
