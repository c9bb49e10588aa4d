"""A deterministic finite automaton (DFA) that accepts exactly the token sequences a list of BPE merges can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from one state with a self-loop for every base symbol, and applies each merge ``left + right -> merged`` in order:

* wherever ``left`` followed by ``right`` can be read, an arc ``merged`` is added directly to the same target state;
* ``left`` is redirected to a new copy of its old target, without the arc ``right``.

Each state has an arc for most tokens, so the transition table stores only the missing arcs. A state without ``right``
also never gains arcs for later tokens that begin with ``right``. Tokens are numbered so these form a single interval.
"""

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, chain

_NO_TOKEN = -1


class TokenAutomaton:
    """A DFA compiled from BPE merges. Arcs with the same label share a target, so a state's id is the last token read."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        n_tokens = max(vocabulary.values()) + 1
        self._inner = {
            label: token for label, token in vocabulary.items() if len(label) == 1
        }
        self._final = {
            label[0]: token
            for label, token in vocabulary.items()
            if label and label[1:] == end_of_word_suffix
        }
        self._start = self._n_tokens = n_tokens
        self._column, subtree_ends = _number_left_parent_forest(n_tokens, rules)

        expansions = {
            token: (token,)
            for token in chain(self._inner.values(), self._final.values())
        }
        seen_tokens = set(expansions)
        gap_bounds: list[list[int]] = [[]] * (n_tokens + 1)
        for left, right, merged in rules:
            if merged in seen_tokens or not {left, right} <= seen_tokens:
                raise ValueError(
                    "Every merge must make a new token out of two earlier ones."
                )
            seen_tokens.add(merged)
            insert_at = bisect_right(gap_bounds[left], self._column[right])
            if insert_at % 2 == 0 and left in expansions and right in expansions:
                expansions[merged], gap_bounds[merged] = (
                    expansions[left] + expansions[right],
                    gap_bounds[right],
                )
                gap = [self._column[right], subtree_ends[right][-1]]
                gap_bounds[left] = (
                    gap_bounds[left][:insert_at] + gap + gap_bounds[left][insert_at:]
                )
            subtree_ends[left].pop()
        self._row_starts = array("i", accumulate(map(len, gap_bounds), initial=0))
        self._gaps = array("i", chain.from_iterable(gap_bounds))
        self._index_labels(expansions)

    def has_arc(self, state: int, token: int) -> bool:
        """Check whether a transition exists. A token is in one of the state's gaps if its bisection index is odd."""
        row_starts = self._row_starts
        return (
            bisect_right(
                self._gaps,
                self._column[token],
                row_starts[state],
                row_starts[state + 1],
            )
            % 2
            == 0
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Check whether the tokens are the canonical BPE encoding of the word they decode to."""
        transitions = zip([self._start, *tokens], tokens)
        return all(
            self._width[token] and self.has_arc(state, token)
            for state, token in transitions
        )

    def encode(self, word: str) -> list[int]:
        """Encode a word as its unique accepted token sequence. Out-of-vocabulary characters are skipped.

        Tries the longest match first and backtracks on a dead end. Only one path leads to any position in the word,
        so no position is visited twice and the running time is linear in the word's length.
        """
        symbols = [*map(self._inner.get, word[:-1]), self._final.get(word[-1:])]
        symbols = [symbol for symbol in symbols if symbol is not None]
        path, position = [self._start], 0
        while position < len(symbols):
            token = self._longest_label(symbols, position)
            while token == _NO_TOKEN or not self.has_arc(path[-1], token):
                if token == _NO_TOKEN:
                    token = path.pop()
                    position -= self._width[token]
                token = self._shorter[token]
            path.append(token)
            position += self._width[token]
        return path[1:]

    def _index_labels(self, expansions: Mapping[int, tuple[int, ...]]) -> None:
        """Build a trie of the arc labels, and link each label to its longest proper prefix that is also a label."""
        self._trie: dict[int, int] = {}
        token_by_node = {}
        for token, expansion in expansions.items():
            node = 0
            for symbol in expansion:
                node = self._trie.setdefault(
                    node * self._n_tokens + symbol, len(self._trie) + 1
                )
            token_by_node[node] = token
        self._token_at = array(
            "i",
            (token_by_node.get(node, _NO_TOKEN) for node in range(len(self._trie) + 1)),
        )
        all_expansions = [expansions.get(token, ()) for token in range(self._n_tokens)]
        self._width = array("i", map(len, all_expansions))
        self._shorter = array(
            "i",
            (self._longest_label(expansion[:-1], 0) for expansion in all_expansions),
        )

    def _longest_label(self, symbols: Sequence[int], start: int) -> int:
        node, longest_match = 0, _NO_TOKEN
        for index in range(start, len(symbols)):
            node = self._trie.get(node * self._n_tokens + symbols[index])
            if node is None:
                break
            if self._token_at[node] != _NO_TOKEN:
                longest_match = self._token_at[node]
        return longest_match


def _number_left_parent_forest(
    n_tokens: int, rules: Sequence[tuple[int, int, int]]
) -> tuple[array, list[list[int]]]:
    """Assign preorder numbers in the forest where a token's parent is its left part, visiting later merges first.

    Also returns, for each token, the exclusive end of its subtree's range when its first 0, 1, 2, ... children count.
    """
    subtree_sizes = [1] * n_tokens
    for left, _, merged in reversed(rules):
        subtree_sizes[left] += subtree_sizes[merged]
    children: list[list[int]] = [[] for _ in range(n_tokens)]
    for left, _, merged in reversed(rules):
        children[left].append(merged)
    merged_tokens = [merged for _, _, merged in rules]
    roots = sorted(set(range(n_tokens)).difference(merged_tokens))
    preorder = array("i", bytes(4 * n_tokens))
    subtree_ends = [[] for _ in range(n_tokens)]
    for root, start in zip(
        roots, accumulate((subtree_sizes[root] for root in roots), initial=0)
    ):
        preorder[root] = start
    for token in chain(roots, merged_tokens):
        subtree_ends[token] = list(
            accumulate(
                (subtree_sizes[child] for child in children[token]),
                initial=preorder[token] + 1,
            )
        )
        for child, start in zip(children[token], subtree_ends[token]):
            preorder[child] = start
    return preorder, subtree_ends
