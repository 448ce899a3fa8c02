"""Rule-based quality filtering: line-level cleaning followed by document-level checks.

All rules are row-level SQL expressions, so they need no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormlake.llm.columns import WORD, with_sql_columns, bind_variables

SYMBOL = r"r'[#*$%&|<>]'"

# Lowercase phrases from legal notices, cookie banners and placeholders in English, French, German and Spanish.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "licensed under",
        "released under",
        "privacy policy",
        "cookie policy",
    ),
    *(
        "use cookies",
        "uses cookies",
        "terms of use",
        "terms of service",
        "enable javascript",
        "lorem ipsum",
    ),
    *(
        "tous droits réservés",
        "sous licence",
        "politique de confidentialité",
        "mentions légales",
    ),
    *(
        "utilise des cookies",
        "utilisons des cookies",
        "conditions d'utilisation",
        "activer javascript",
    ),
    *(
        "alle rechte vorbehalten",
        "lizenziert unter",
        "datenschutzerklärung",
        "nutzungsbedingungen",
    ),
    *("verwendet cookies", "verwenden cookies", "aktivieren sie javascript"),
    *(
        "todos los derechos reservados",
        "bajo licencia",
        "política de privacidad",
        "aviso legal",
    ),
    *(
        "utiliza cookies",
        "utilizamos cookies",
        "usamos cookies",
        "términos de uso",
        "condiciones de uso",
    ),
)

# Lowercase prefixes of link and button text, in the same languages.
NAVIGATION_PHRASES = (
    *(
        "skip to content",
        "back to top",
        "click here",
        "read more",
        "next page",
        "previous page",
    ),
    *("sign in", "log in", "share this"),
    *(
        "aller au contenu",
        "cliquez ici",
        "lire la suite",
        "page suivante",
        "page précédente",
        "se connecter",
    ),
    *(
        "zum inhalt",
        "hier klicken",
        "weiterlesen",
        "nächste seite",
        "vorherige seite",
        "anmelden",
    ),
    *(
        "saltar al contenido",
        "haz clic aquí",
        "leer más",
        "página siguiente",
        "iniciar sesión",
    ),
)

_DATED_COPYRIGHT = r"r'(?i)(?:©|\(c\)|copyright)\D{0,30}(?:19|20)\d\d(?!\d)'"
_LINK = r"r'(?:https?://|www\.)\S++'"
_DIGITS, _CAPITALS = "'[0-9]++'", r"r'\p{Lu}++'"
_SENTENCE_END = r"""r'[.!?…。！？؟।]["\x27”’»)\]]*+(?:\s|$)'"""
_FINAL_MARK = r"""r'[.!?…。！？؟।:]["\x27”’»)\]]*+\s*+$'"""
_PUNCTUATION_NOISE = r"r'[#*$%&<>!?]{2,}+'"
_MENU_SEPARATOR = r"r'[|»›>·•](?<=\s.)(?=\s|$)'"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line rules, and the maximum fraction of characters a document may lose."""

    min_chars_per_noise: int = 25
    min_chars_per_separator: int = 40
    max_notice_chars: int = 200
    max_link_chars: int = 40
    max_link_share: float = 0.5
    min_shaped_chars: int = 12
    max_digit_share: float = 0.5
    max_capital_share: float = 0.5
    max_lost_share: float = 0.5
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines that violate a rule, and flag documents that lose too much text as a result.

    Each line is counted under the first rule it violates; lines without words are always kept.

    - ``boilerplate``: a short line with a dated copyright notice, or a legal or banner phrase.
    - ``navigation``: a menu of separated items, mostly URLs, or a very short line starting with link text.
    - ``punctuation``: many runs of symbols, or neither terminal punctuation nor a complete sentence.
    - ``shape``: mostly digits or mostly uppercase, unless the line is too short to tell.

    Adds ``clean_text``, ``n_<rule>_lines``, ``lost_share`` (the fraction of characters removed, excluding
    newlines) and ``passed``. A null text is treated as empty, and a text with no words left does not
    pass. Every line is checked even in very long texts, in time linear in the text length.
    """
    lines = r"split(coalesce(text, ''), '\n')"
    intermediate_exprs = {
        "judged": f"transform({lines}, line -> named_struct('line', line, 'broken', {_violated_rule_sql(rules)}))",
        "cleaned": r"array_join(filter(judged, row -> row.broken IS NULL).line, '\n')",
        "lost": f"coalesce(try_divide({_count_chars_where('row.broken IS NOT NULL')}, {_count_chars_where('true')}), 0D)",
    }
    count_exprs = {
        f"n_{rule}_lines": f"bigint(size(filter(judged, row -> row.broken = '{rule}')))"
        for rule in ("boilerplate", "navigation", "punctuation", "shape")
    }
    passed = f"lost <= {rules.max_lost_share}D AND cleaned RLIKE {WORD}"
    return with_sql_columns(
        docs,
        intermediate_exprs,
        clean_text="cleaned",
        **count_exprs,
        lost_share="lost",
        passed=passed,
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts for detecting low-content or repetitive texts. All are 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and the code points in them.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once.

    Trigrams are sorted as integer keys with a hash in the high bits and a position in the low bits. Only
    those with equal hashes are then sorted by their words, so the count is exact and takes O(n log n)
    time for n words.
    """
    trigram_words = "words[at], words[at + 1], words[at + 2]"
    positions = "if(size(words) < 3, array(), sequence(0, size(words) - 3))"
    same_hash = "shiftright(key ^ get(keys, n - 1), 32) = 0 OR shiftright(key ^ get(keys, n + 1), 32) = 0"
    trigram_struct = bind_variables(
        f"named_struct('words', concat_ws(' ', {trigram_words}), 'at', at)",
        at="int(key & 2147483647)",
    )
    is_repeated = "row.words IN (get(windows, n - 1).words, get(windows, n + 1).words)"
    intermediate_exprs = {
        "whole": "coalesce(text, '')",
        "words": f"regexp_extract_all(whole, {WORD}, 0)",
        "lines": rf"filter(split(whole, '\n'), line -> line RLIKE {WORD})",
        "keys": f"sort_array(transform({positions}, at -> shiftleft(bigint(hash({trigram_words})), 32) | at))",
        "windows": f"sort_array(transform(filter(keys, (key, n) -> {same_hash}), key -> {trigram_struct}))",
        "repeats": f"filter(windows, (row, n) -> {is_repeated}).at",
        "covered": "flatten(transform(repeats, at -> array(at, at + 1, at + 2)))",
    }
    return with_sql_columns(
        docs,
        intermediate_exprs,
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(regexp_count(whole, {SYMBOL}))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="bigint(size(array_distinct(covered)))",
    )


def _violated_rule_sql(rules: LineRules) -> str:
    has_boilerplate_phrase = _matches_any_phrase("contains", rules.boilerplate_phrases)
    has_navigation_prefix = _matches_any_phrase("startswith", rules.navigation_phrases)
    case_expr = f"""CASE
        WHEN NOT line RLIKE {WORD} THEN NULL
        WHEN chars <= {rules.max_notice_chars} AND (line RLIKE {_DATED_COPYRIGHT} OR {has_boilerplate_phrase})
          THEN 'boilerplate'
        WHEN chars <= {rules.max_link_chars} AND {has_navigation_prefix}
          OR regexp_count(line, {_MENU_SEPARATOR}) > 1 + chars div {rules.min_chars_per_separator}
          OR (contains(line, '://') OR contains(line, 'www.')) AND {_matched_char_ratio(_LINK)} > {rules.max_link_share}D
          THEN 'navigation'
        WHEN regexp_count(line, {_PUNCTUATION_NOISE}) > 1 + chars div {rules.min_chars_per_noise}
          OR NOT (line RLIKE {_SENTENCE_END} OR line RLIKE {_FINAL_MARK}) THEN 'punctuation'
        WHEN chars < {rules.min_shaped_chars} THEN NULL
        WHEN {_matched_char_ratio(_DIGITS)} > {rules.max_digit_share}D OR {_matched_char_ratio(_CAPITALS)} > {rules.max_capital_share}D
          THEN 'shape'
    END"""
    return bind_variables(case_expr, chars="length(line)")


def _matched_char_ratio(pattern: str) -> str:
    return f"length(array_join(regexp_extract_all(line, {pattern}, 0), '')) / chars"


def _matches_any_phrase(sql_function: str, phrases: tuple[str, ...]) -> str:
    quoted = (
        "'" + phrase.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for phrase in phrases
    )
    predicate = " OR ".join(
        ["false", *(f"{sql_function}(plain, {phrase})" for phrase in quoted)]
    )
    return bind_variables(predicate, plain="lower(trim(line))")


def _count_chars_where(condition: str) -> str:
    return f"aggregate(judged, 0L, (total, row) -> total + if({condition}, length(row.line), 0))"
