"""Remove boilerplate lines repeated across a site's pages, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import named_columns
from stormlake.llm.columns import WORD, with_sql_columns, bind_variables
from stormlake.llm.groups import aggregate_for_skew_join
from stormlake.llm.workspace import Workspace, open_workspace

URL_HOST_SQL = "lower(try_parse_url(url, 'HOST'))"
NUM_SALTS = 32
NEAR_DUPLICATE_PERCENT = 90

_LINES = r"split(text, '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r')"
_LINE_HASH = f"xxhash64({_TRIMMED_LINE})"


def remove_boilerplate(
    pages: DataFrame,
    host: str = "source",
    max_ratio: float = 0.05,
    min_pages: int = 2,
    count_copies: bool = True,
) -> DataFrame:
    """Add ``clean_text`` (the text without boilerplate lines), ``n_lines`` and ``n_removed_lines``.

    ``host`` is a SQL expression, such as ``URL_HOST_SQL``. A line is boilerplate if it occurs in more than
    ``max_ratio`` of its host's pages and in at least ``min_pages`` pages (two by default). Lines are
    trimmed before comparison, and lines without words are always kept.

    Every row counts as a page, including duplicates and rows without text. Pages with a null host are
    unchanged, a null text stays null and has zero lines, and very long texts are not truncated.

    If ``count_copies`` is false, duplicates count as one page, so a widely copied article keeps its lines.
    Pages of a host are duplicates if their text is identical, or if at least ``NEAR_DUPLICATE_PERCENT`` of
    their characters are in lines shared with other pages and their longest shared line is the same.

    A host has fewer boilerplate lines than its mean lines per page divided by ``max_ratio``, so they
    fit in one row. Spark broadcasts those rows if their materialized size allows it. Otherwise the
    pages are shuffled once, with a salted join key to spread each host over many tasks.
    """
    if min_pages < 2:
        raise ValueError("a line on a single page is no boilerplate")
    with open_workspace(pages.sparkSession, "boilerplate") as workspace:
        lines = _explode_page_lines(pages, host)
        boilerplate = (
            _find_boilerplate_lines(
                lines if count_copies else _collapse_duplicate_pages(lines, workspace),
                max_ratio,
                min_pages,
            )
            .groupBy("host")
            .agg(*named_columns(hashes="sort_array(collect_list(line_hash))"))
            .selectExpr(
                "host", "hashes", f"explode(sequence(0, {NUM_SALTS - 1})) AS salt"
            )
        )
        boilerplate = workspace.result(boilerplate).alias("site")
    salted = pages.selectExpr(
        "struct(*) AS page", f"{host} AS host", f"pmod(hash(text), {NUM_SALTS}) AS salt"
    )
    joined = salted.join(boilerplate, ["host", "salt"], "left").select(
        "page", "page.text", "hashes"
    )
    variables = {
        "lines": _LINES,
        "kept": f"if(hashes IS NULL, lines, filter(lines, line -> NOT {_sorted_array_contains('hashes', _LINE_HASH)}))",
    }
    output_columns = {
        "clean_text": r"array_join(kept, '\n')",
        "n_lines": "if(lines IS NULL, 0L, size(lines))",
        "n_removed_lines": "if(lines IS NULL, 0L, size(lines) - size(kept))",
    }
    cleaned = with_sql_columns(joined, variables, **output_columns)
    page = F.col("page").dropFields(*output_columns)
    return cleaned.select(page.alias("page"), *output_columns).select(
        "page.*", *output_columns
    )


def _explode_page_lines(pages: DataFrame, host: str) -> DataFrame:
    """Return ``host, page, line_hash, chars`` for each page's distinct lines, plus one null-line row per page."""
    line = f"named_struct('line_hash', {_LINE_HASH}, 'chars', length({_TRIMMED_LINE}))"
    lines = f"transform(filter({_LINES}, line -> line RLIKE {WORD}), line -> {line})"
    # Sort and drop adjacent duplicates, because ``array_distinct`` is quadratic on structs.
    distinct_lines = bind_variables(
        "filter(lines, (line, n) -> NOT line <=> get(lines, n - 1))",
        lines=f"sort_array({lines})",
    )
    with_host = pages.selectExpr(
        f"{host} AS host", "coalesce(text, '') AS text"
    ).filter("host IS NOT NULL")
    return with_host.selectExpr(
        "host",
        "xxhash64(text) AS page",
        f"inline_outer(array_append({distinct_lines}, NULL))",
    )


def _collapse_duplicate_pages(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the shared-line rows and null-line rows, treating each group of duplicate pages as one page."""
    lines = workspace.store(lines.distinct())
    shared_hashes = workspace.store(
        lines.groupBy("host", "line_hash").count().filter("count > 1").drop("count")
    )
    shared_lines = workspace.store(lines.join(shared_hashes, ["host", "line_hash"]))
    shared_aggs = named_columns(
        shared_chars="sum(chars)", longest="max_by(line_hash, struct(chars, line_hash))"
    )
    page_sizes = lines.groupBy("host", "page").agg(*named_columns(chars="sum(chars)"))
    duplicate_groups = page_sizes.join(
        shared_lines.groupBy("host", "page").agg(*shared_aggs), ["host", "page"], "left"
    ).selectExpr(
        "host",
        "page",
        f"if(100 * shared_chars >= {NEAR_DUPLICATE_PERCENT} * chars, longest, page) AS copies",
    )
    with_groups = shared_lines.unionByName(lines.filter("line_hash IS NULL")).join(
        duplicate_groups, ["host", "page"]
    )
    return workspace.store(with_groups.select("host", "copies", "line_hash").distinct())


def _find_boilerplate_lines(
    lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``host, line_hash`` for the lines that exceed their host's page frequency thresholds.

    Only hashes are shuffled, after partial aggregation, so neither a large host nor a line that
    occurs on a third of all pages overloads a single task.
    """
    page_counts = aggregate_for_skew_join(
        lines.filter("line_hash IS NULL"), "host", *named_columns(total="count(*)")
    )
    line_counts = (
        lines.filter("line_hash IS NOT NULL").groupBy("host", "line_hash").count()
    )
    frequent_lines = line_counts.filter(F.col("count") >= min_pages).join(
        page_counts, "host"
    )
    return frequent_lines.filter(F.col("count") / F.col("total") > max_ratio).select(
        "host", "line_hash"
    )


def _sorted_array_contains(values: str, target: str) -> str:
    """Build a SQL binary search, which avoids quadratic time for long pages on boilerplate-heavy sites."""
    steps = f"sequence(int(log2(size({values}))), 0)"
    next_index = f"if(get({values}, at + shiftleft(1, bit)) <= wanted, at + shiftleft(1, bit), at)"
    return bind_variables(
        f"{values}[aggregate({steps}, 0, (at, bit) -> {next_index})] = wanted",
        wanted=target,
    )
