"""Synthetic training samples of random strings and ordinary identifiers, for corpora without labelled secrets."""

import importlib
from inspect import isclass, ismodule

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.llm.sampling import sample_by_hash

# Python standard library modules that supply realistic snake_case and CamelCase identifiers.
_STDLIB_MODULES = (
    "argparse ast asyncio builtins codecs collections concurrent.futures configparser csv dataclasses "
    "datetime decimal difflib email.errors email.message errno ftplib functools gettext http http.client "
    "http.cookiejar importlib.machinery inspect io ipaddress locale logging logging.handlers mailbox "
    "multiprocessing optparse os pathlib pickle platform pydoc shutil smtplib socket statistics subprocess "
    "sys tarfile threading token traceback types typing unittest unittest.mock urllib.request xml.dom "
    "xml.dom.minidom xml.sax xml.sax.handler zipfile"
).split()

_WORD_PAIR_PATTERN = r"r'(?<![\p{L}\p{N}])[A-Za-z]++ [A-Za-z]++(?![\p{L}\p{N}])'"
_SYNTHETIC_NUMBER_SQL = (
    "lpad(string(pmod(xxhash64(words), 10000000000000000)), 16, '0')"
)
_SYNTHETIC_DATE_SQL = "string(date_from_unix_date(pmod(hash(words), 25000)))"
_BASE64_DIGEST_SQL = "base64(unhex(md5(words)))"

_NON_RANDOM_SAMPLE_EXPRS = (
    *(f"replace(words, ' ', '{separator}')" for separator in ("", "_", "-", "/")),
    "replace(initcap(words), ' ')",
    "concat(left(words, 1), substr(replace(initcap(words), ' '), 2))",
    "upper(replace(words, ' ', '_'))",
    "concat(replace(words, ' ', '_'), pmod(hash(words), 100))",
    f"concat(replace(words, ' ', '/'), '/', {_SYNTHETIC_DATE_SQL})",
    f"regexp_replace({_SYNTHETIC_NUMBER_SQL}, r'(\\d{{4}})\\B', if(hash(words) < 0, '$1-', '$1'))",
    f"regexp_replace({_SYNTHETIC_NUMBER_SQL}, r'(\\d)(\\d{{3}})(\\d{{3}})(\\d{{4}})\\d*', '+$1-$2-$3-$4')",
)
_RANDOM_SAMPLE_EXPRS = (
    "md5(words)",
    _BASE64_DIGEST_SQL,
    f"translate({_BASE64_DIGEST_SQL}, '+/', '-_')",
    f"upper(translate({_BASE64_DIGEST_SQL}, '+/', '27'))",
)


def build_labelled_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Build training rows with columns ``sample, is_random``.

    Non-random samples include identifiers from the Python standard library. Their words, and word pairs from
    about ``max_documents`` documents, are also formatted in other naming styles and as paths, alongside
    synthetic dates and numbers. Random samples are digests of those words in common key encodings.
    """
    name_col = F.explode(F.split(F.lit(" ".join(_collect_stdlib_names())), " ")).alias(
        "name"
    )
    names_df = docs.sparkSession.range(1, numPartitions=1).select(name_col)
    name_words_df = names_df.selectExpr(
        "trim(lower(regexp_replace(name, '_+|(?<=[a-z])(?=[A-Z])', ' '))) AS words"
    )
    sampled_docs = sample_by_hash(docs.select("doc_id", "text"), max_documents)
    word_pairs_df = sampled_docs.selectExpr(
        f"explode(regexp_extract_all(text, {_WORD_PAIR_PATTERN}, 0)) AS words"
    )
    styled_df = name_words_df.selectExpr(
        "words", f"explode(sequence(0, {len(_NON_RANDOM_SAMPLE_EXPRS) - 1})) AS style"
    ).union(word_pairs_df.selectExpr("words", "hash(words, 1)"))
    non_random_expr = f"elt(pmod(style, {len(_NON_RANDOM_SAMPLE_EXPRS)}) + 1, {', '.join(_NON_RANDOM_SAMPLE_EXPRS)})"
    random_expr = f"rtrim('=', elt(pmod(hash(words, style), {len(_RANDOM_SAMPLE_EXPRS)}) + 1, {', '.join(_RANDOM_SAMPLE_EXPRS)}))"
    synthetic_df = styled_df.selectExpr(
        f"stack(2, {non_random_expr}, false, {random_expr}, true) AS (sample, is_random)"
    )
    return synthetic_df.union(names_df.selectExpr("name", "false"))


def _collect_stdlib_names() -> list[str]:
    modules = [importlib.import_module(name) for name in _STDLIB_MODULES]
    classes = [
        member
        for module in modules
        for member in vars(module).values()
        if isclass(member)
    ]
    # A package also exposes whichever submodules are already imported; skip modules to keep the model deterministic.
    members = (
        item for namespace in (*modules, *classes) for item in vars(namespace).items()
    )
    return sorted(
        {name for name, member in members if name[0] != "_" and not ismodule(member)}
    )
