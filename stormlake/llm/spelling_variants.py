"""Grouping of rare spelling variants under their most likely canonical form.

Word pairs at edit distance 1 are found with a trie over letter counts (see ``frequency_trie``). The
vocabulary is never collected or broadcast. Spark descends the trie until there is a subtree for every task,
then continues with one shuffle per level until each subtree and its query words fit in a single task. That
task then searches the subtree depth-first.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.llm.frequency_trie import (
    BOTH_SPENT,
    SURPLUS_SPENT,
    UNSPENT,
    EncodedWords,
    find_one_edit_pairs,
)
from stormlake.llm.groups import map_groups, task_count
from stormlake.llm.workspace import Workspace, open_workspace

LETTER = r"[A-Za-zÀ-ÿ]"

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Most words contain zero, one or two letters from any given letter group.
_HOT_BRANCH_COUNT = 3
# Number of letters between the common prefix and the common suffix of the words at a leaf.
_REMAINING_LETTERS_SQL = f"(length(word) - int(spent = {SURPLUS_SPENT}) - head - tail)"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null or empty text yields no rows, and long texts are not truncated. Duplicate rows are not removed.
    """
    matches_sql = f"regexp_extract_all(text, r'{LETTER}{{{max(min_length, 1)},}}', 0)"
    return (
        # explode_outer stops Spark from running the regex twice per text, first to check for any match.
        docs.selectExpr("doc_id", f"explode_outer({matches_sql}) AS run")
        .filter("run IS NOT NULL")
        .selectExpr(
            "doc_id",
            f"translate(run, '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}') AS word",
        )
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
    letter_groups: int = 12,
    task_words: int = 100_000,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are *neighbours* if they differ by one inserted, deleted or substituted code point.

    - ``n`` is the word's row count, and ``n_near`` is its number of neighbours.
    - ``form`` is its most frequent neighbour, with ties broken by ascending code-point order, provided it
      is at least ``min_ratio`` times as frequent. ``form_n`` is that word's count. Otherwise both are null.
    - ``root`` is the last word in the chain of ``form`` links, or the word itself if it has no form.

    Null and empty words are dropped, other columns are ignored, and there is no maximum word length. Empty
    input produces empty output. ``letter_groups`` sets the trie depth and ``task_words`` limits the number
    of words per subtree; neither affects the result.
    """
    if min_ratio < 2 or letter_groups < 1:
        raise ValueError(
            "a form must be at least twice as common, and the trie needs a level"
        )
    word_counts = occurrences.groupBy("word").agg(*named_columns(n="count(*)"))
    # Tie the length check to the count so that it is not pushed down and evaluated for every occurrence.
    is_eligible = f"if(length(word) >= {max(min_length, 1)}, n, NULL) >= {min_count}"
    with open_workspace(occurrences.sparkSession, "variants") as workspace:
        words = workspace.store(word_counts.filter(is_eligible))
        pairs = _find_one_edit_word_pairs(
            words,
            _build_balanced_letter_groups(words, letter_groups),
            task_words,
            workspace,
        )
        symmetric_pairs = pairs.selectExpr(
            "stack(2, first, second, second_n, second, first, first_n) AS (word, other, other_n)"
        )
        most_frequent_sql = "min(named_struct('rarity', -other_n, 'word', other))"
        neighbours = symmetric_pairs.groupBy("word").agg(
            *named_columns(n_near="count(*)", best=most_frequent_sql)
        )
        meets_min_ratio = f"-best.rarity >= {min_ratio} * n"
        with_forms = words.join(neighbours, "word", "left").select(
            "word",
            "n",
            *named_columns(
                n_near="coalesce(n_near, 0)",
                form=f"if({meets_min_ratio}, best.word, NULL)",
            ),
            *named_columns(form_n=f"if({meets_min_ratio}, -best.rarity, NULL)"),
        )
        with_forms = workspace.store(with_forms)
        with_roots = with_forms.join(
            _resolve_roots(with_forms, workspace), "word", "left"
        )
        return workspace.result(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def _build_balanced_letter_groups(words: DataFrame, groups: int) -> list[str]:
    """Split the letters into groups of similar total frequency. Collects at most one count per code point."""
    letter_counts = (
        words.selectExpr("explode(split(word, '')) AS letter").groupBy("letter").count()
    )
    group_letters = [""] * groups
    group_totals = [0] * groups
    for letter, frequency in sorted(
        letter_counts.collect(), key=lambda row: (-row["count"], row["letter"])
    ):
        smallest_group = group_totals.index(min(group_totals))
        group_letters[smallest_group] += letter
        group_totals[smallest_group] += frequency
    return [letters for letters in group_letters if letters] or [""]


def _find_one_edit_word_pairs(
    words: DataFrame, groups: list[str], task_words: int, workspace: Workspace
) -> DataFrame:
    """Return ``first, first_n, second, second_n`` for each distinct pair of words at edit distance 1.

    A *visit* is a word's search state at a trie node. A visit with its edit budget unspent also indexes the
    word at that node. Nodes with no indexed words are pruned, and visits to oversized nodes descend a level.
    """
    root_visits = words.selectExpr(
        "*", "0L AS node", f"{UNSPENT} AS spent", "0 AS head", "0 AS tail"
    )
    start_level = min(
        int(math.log(task_count(words), _HOT_BRANCH_COUNT)), len(groups) - 1
    )
    frontier = reduce(_descend_by_letter_count, groups[:start_level], root_visits)
    subtrees = []
    for level in count(start_level):
        visits = (
            _descend_by_letter_count(frontier, groups[level])
            if level < len(groups)
            else _split_leaves_by_word_half(frontier)
        )
        aggregations = named_columns(
            filed=f"any(spent = {UNSPENT})", crowded=f"count(*) > {task_words}"
        )
        nodes = workspace.store(
            visits.groupBy("node").agg(*aggregations).filter("filed").drop("filed")
        )
        visits = workspace.store(visits.join(nodes, "node"))
        should_split = (
            "crowded"
            if level + 1 < len(groups)
            else f"crowded AND {_REMAINING_LETTERS_SQL} > 1"
        )
        subtrees.append(
            visits.filter(f"NOT ({should_split})").select("node", "word", "n", "spent")
        )
        frontier = visits.filter(should_split).drop("crowded")
        if frontier.isEmpty():
            break
    schema = "first string, first_n bigint, second string, second_n bigint"
    pairs = map_groups(
        reduce(DataFrame.union, subtrees),
        "node",
        partial(_search_subtrees, groups),
        schema,
    )
    swapped_sql = "struct(second AS first, second_n AS first_n, first AS second, first_n AS second_n)"
    return pairs.selectExpr(
        f"inline(array(if(first < second, struct(*), {swapped_sql})))"
    ).distinct()


def _descend_by_letter_count(visits: DataFrame, letters: str) -> DataFrame:
    """Move each visit to the child for its letter count, and to an off-by-one child if the edit budget allows."""
    letter_count = F.length("word") - F.length(F.translate("word", letters, ""))
    deltas_sql = (
        f"if(spent = {BOTH_SPENT}, array(0), array(0, if(spent = {UNSPENT}, -1, 1)))"
    )
    return (
        visits.withColumn("own", letter_count)
        .selectExpr("*", f"explode({deltas_sql}) AS change")
        .filter("own + change >= 0")
        .withColumns(
            {
                "node": F.expr("xxhash64(node, own + change)"),
                "spent": F.expr("spent + abs(change)"),
            }
        )
        .drop("own", "change")
    )


def _split_leaves_by_word_half(visits: DataFrame) -> DataFrame:
    """Split leaves with too many anagrams by keying on each word half, since one edit leaves one half intact."""
    half_length = f"int({_REMAINING_LETTERS_SQL} div 2)"
    return visits.selectExpr(
        *("word", "n", "node", "spent"),
        f"stack(2, head + {half_length}, tail, head, tail + {_REMAINING_LETTERS_SQL} - {half_length}) AS (head, tail)",
    ).withColumn(
        "node", F.expr("xxhash64(node, head, left(word, head), right(word, tail))")
    )


def _search_subtrees(
    groups: list[str], visits: pa.RecordBatch, subtrees: np.ndarray
) -> Iterator[pa.RecordBatch]:
    subtree_ids = np.repeat(np.arange(len(subtrees) - 1), np.diff(subtrees))
    words = visits["word"]
    counts = visits["n"]
    is_indexed = visits["spent"].to_numpy() == UNSPENT
    for first, second in find_one_edit_pairs(
        EncodedWords(words.to_pylist()), subtree_ids, is_indexed, groups
    ):
        columns = [
            column.take(indices)
            for indices in (first, second)
            for column in (words, counts)
        ]
        yield pa.record_batch(columns, ["first", "first_n", "second", "second_n"])


def _resolve_roots(with_forms: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``word, root`` for each word that has a form, using pointer jumping.

    Counts at least double at each link of a chain, so few iterations are needed.
    """
    links = with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = workspace.store(
            links.join(links.toDF("root", "further"), "root", "left")
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return links
        links = next_hops.selectExpr("word", "coalesce(further, root) AS root")
