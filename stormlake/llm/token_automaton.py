"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state with a transition for every byte, and adds one gadget per merge ``u v``:

1. Add a transition ``uv`` parallel to every path ``u v``.
2. Redirect the ``u`` transitions to a new copy of their target without ``v`` (and without ``uv`` if u == v).

All transitions on a token lead to the same state, so each row of the transition table needs only one
bit per token. Rows are split into pages shared between copied states, which keeps the table for 50,000
merges at about 20 MB instead of 300 MB.
"""

from array import array

from stormlake.llm.vocabulary import Vocabulary

START_STATE = 0
NOT_FOUND = -1

_PAGE_BITS = 10
_PAGE_SIZE = 1 << _PAGE_BITS


class TokenAutomaton:
    """The compiled DFA, plus a trie of transition labels for finding candidate tokens in the input.

    The trie is larger than the DFA and cheap to build, so it is built lazily on the first ``encode`` call.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.labels, self.trie = vocabulary.tokens, None
        self._add_gadgets(vocabulary)

    def step(self, state: int, token: int) -> int:
        """Return the next state, or ``NOT_FOUND`` if ``state`` has no transition on ``token``."""
        column = self.columns[token]
        page = self.pages[self.rows[state * self.row_length + (column >> _PAGE_BITS)]]
        return (
            NOT_FOUND if page >> (column & _PAGE_SIZE - 1) & 1 else self.targets[token]
        )

    def encode(self, word: bytes) -> list[int]:
        """Encode a non-empty word as the tokens on the unique path from the start state that spells it.

        Tries the longest match first and backtracks. Only one path leads to each position, so a dead-end
        position is never revisited and the running time is linear in the word length.
        """
        if self.trie is None:
            self._index_labels()
        labels = self.labels
        prefix_tokens = self.shorter
        step = self.step
        longest_label = self._longest_label
        tokens = []
        states = [START_STATE]
        dead_ends = set()
        position = 0
        token = longest_label(word, 0)
        while True:
            end = position + len(labels[token])
            if end not in dead_ends and (state := step(states[-1], token)) != NOT_FOUND:
                tokens.append(token)
                if end == len(word):
                    return tokens
                states.append(state)
                position, token = end, longest_label(word, end)
                continue
            while prefix_tokens[token] == NOT_FOUND:
                dead_ends.add(position)
                states.pop()
                token = tokens.pop()
                position -= len(labels[token])
            token = prefix_tokens[token]

    def _add_gadgets(self, vocabulary: Vocabulary) -> None:
        """Build the transition table, in which a set bit marks a missing transition.

        A merged token ``uv`` is valid in every state where ``u`` was valid at the time of the merge. Each
        token is therefore allocated a column range, and tokens that extend it are allocated from the end of
        that range. Masking a token's current range in a row then also removes the transitions that later
        gadgets would have derived from it.
        """
        vocab_size = len(self.labels)
        range_sizes = _left_subtree_sizes(vocabulary)
        self.columns, self.targets, next_column = (
            [0] * vocab_size,
            [NOT_FOUND] * vocab_size,
            0,
        )
        for token in vocabulary.byte_tokens:
            self.columns[token], self.targets[token] = next_column, START_STATE
            next_column += range_sizes[token]
        self.row_length = -(-vocab_size // _PAGE_SIZE)
        self.rows, self.pages, page_ids = array("i", [0] * self.row_length), [0], {0: 0}
        for left, right, merged in vocabulary.merges:
            removed_columns = range(
                self.columns[right], self.columns[right] + range_sizes[right]
            )
            range_sizes[left] -= range_sizes[merged]
            self.columns[merged] = self.columns[left] + range_sizes[left]
            middle_state = self.targets[left]
            if (
                middle_state != NOT_FOUND
                and (end_state := self.step(middle_state, right)) != NOT_FOUND
            ):
                self.targets[merged] = end_state
                self.targets[left] = self._copy_without(
                    middle_state, removed_columns, page_ids
                )

    def _copy_without(
        self, state: int, columns: range, page_ids: dict[int, int]
    ) -> int:
        row = self.rows[state * self.row_length : (state + 1) * self.row_length]
        for i in range(columns[0] // _PAGE_SIZE, columns[-1] // _PAGE_SIZE + 1):
            low = max(columns.start - i * _PAGE_SIZE, 0)
            high = min(columns.stop - i * _PAGE_SIZE, _PAGE_SIZE)
            page = self.pages[row[i]] | (1 << high) - (1 << low)
            row[i] = page_ids.setdefault(page, len(self.pages))
            if row[i] == len(self.pages):
                self.pages.append(page)
        self.rows.extend(row)
        return len(self.rows) // self.row_length - 1

    def _index_labels(self) -> None:
        """Build the trie. Each node stores its children by byte and the longest token ending at or above it."""
        self.trie, self.shorter = [{}, NOT_FOUND], [NOT_FOUND] * len(self.labels)
        reachable_tokens = [
            token for token, target in enumerate(self.targets) if target != NOT_FOUND
        ]
        for token in sorted(
            reachable_tokens, key=lambda token: len(self.labels[token])
        ):
            node = self.trie
            for byte in self.labels[token]:
                node = node[0].setdefault(byte, [{}, node[1]])
            self.shorter[token], node[1] = node[1], token
        self.longest = max(map(len, self.labels))

    def _longest_label(self, word: bytes, start: int) -> int:
        children, token = self.trie
        for byte in word[start : start + self.longest]:
            if byte not in children:
                break
            children, token = children[byte]
        return token


def _left_subtree_sizes(vocabulary: Vocabulary) -> list[int]:
    """For each token, count itself and all tokens transitively derived from it as the left side of a merge."""
    known_tokens = set(vocabulary.byte_tokens)
    for left, right, merged in vocabulary.merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must make a new token from two earlier ones")
        known_tokens.add(merged)
    sizes = [1] * len(vocabulary.tokens)
    for left, _, merged in reversed(vocabulary.merges):
        sizes[left] += sizes[merged]
    return sizes
