"""BPE token counting without materializing token IDs."""

from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.llm.columns import with_arrow_columns, lengths
from stormlake.llm.vocabulary import Vocabulary, CachingPreTokenizer

_REMOVED_SYMBOL = -1


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the full length of each text in UTF-8 bytes and in BPE tokens.

    Null text is treated as empty, and each special token counts as one token. No shuffle is required, and
    a word of n bytes takes O(n log n) time, even for very long words.
    """
    pre_tokenizer = CachingPreTokenizer(
        MergeCounter(vocabulary).count, dict.fromkeys(vocabulary.special_tokens, 1)
    )

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_bytes": lengths(texts),
            "n_tokens": [sum(pre_tokenizer.read(text)) for text in texts.to_pylist()],
        }

    return with_arrow_columns(docs, "n_bytes bigint, n_tokens bigint", count_batch)


class MergeCounter:
    """Applies BPE merges to a word using a doubly linked list of symbols and a min-heap of adjacent pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_tokens = vocabulary.byte_tokens
        self.ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self.results = [merged for *_, merged in vocabulary.merges]

    def count(self, word: bytes) -> int:
        """Return the token count: byte length minus merges applied. Equal-rank pairs merge leftmost first."""
        get_rank = self.ranks.get
        # The trailing sentinel terminates the list at both ends, as index -1 and as the last index.
        symbols = [*map(self.byte_tokens.__getitem__, word), _REMOVED_SYMBOL]
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 2))
        pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
        heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            num_merges += 1
            symbols[left], symbols[right] = self.results[rank], _REMOVED_SYMBOL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for first, second in ((prev_index[left], left), (left, next_index[left])):
                if (rank := get_rank((symbols[first], symbols[second]))) is not None:
                    heappush(heap, (rank, first))
        return len(word) - num_merges
