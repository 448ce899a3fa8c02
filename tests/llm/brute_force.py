"""Brute-force reference implementations of the operators, for small inputs."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def first_violated_rule(line: str, rules) -> str | None:
    """Return the name of the first rule that the line violates, or None."""
    normalized = line.strip(" ").lower()
    length = len(line)

    def match_ratio(pattern: str) -> float:
        return len("".join(re.findall(pattern, line))) / length

    if not WORD_PATTERN.search(line):
        return None
    copyright_match = re.search(
        r"(©|\(c\)|copyright)\D{0,30}(19|20)\d\d(?!\d)", normalized
    )
    if length <= rules.max_notice_chars and (
        copyright_match or any(p in normalized for p in rules.boilerplate_phrases)
    ):
        return "boilerplate"
    separators = re.findall(r"(?a)(?<=\s)[|»›>·•](?=\s|$)", line)
    is_menu = len(separators) > 1 + length // rules.min_chars_per_separator
    is_link = length <= rules.max_link_chars and normalized.startswith(
        rules.navigation_phrases
    )
    if (
        is_menu
        or is_link
        or match_ratio(r"(?a)(?:https?://|www\.)\S+") > rules.max_link_share
    ):
        return "navigation"
    is_noisy = (
        len(re.findall("[#*$%&<>!?]{2,}", line))
        > 1 + length // rules.min_chars_per_noise
    )
    if is_noisy or not re.search(
        r"""(?a)[.!?…。！？؟।]["'”’»)\]]*(\s|$)|:["'”’»)\]]*\s*$""", line
    ):
        return "punctuation"
    uppercase_ratio = sum(unicodedata.category(char) == "Lu" for char in line) / length
    exceeds_ratio = (
        match_ratio("[0-9]") > rules.max_digit_share
        or uppercase_ratio > rules.max_capital_share
    )
    return "shape" if exceeds_ratio and length >= rules.min_shaped_chars else None


def passes_line_rules(text: str, rules) -> bool:
    """Check that dropping invalid lines leaves at least one word and stays within ``max_lost_share``."""
    clean_text = "".join(
        line for line in text.split("\n") if not first_violated_rule(line, rules)
    )
    total_chars = len(text.replace("\n", ""))
    return (
        bool(WORD_PATTERN.search(clean_text))
        and total_chars - len(clean_text) <= rules.max_lost_share * total_chars
    )


def duplicate_page_keys(pages: list[tuple]) -> dict[tuple, tuple]:
    """Map each ``(host, text)`` page to a deduplication key shared only with its duplicates."""
    lines_by_page = {page: distinct_stripped_lines(page[1]) for page in pages}
    page_counts = Counter(
        (host, line) for (host, _), lines in lines_by_page.items() for line in lines
    )
    keys = {}
    for (host, text), lines in lines_by_page.items():
        shared = [line for line in lines if page_counts[host, line] > 1]
        is_duplicate = shared and 10 * len("".join(shared)) >= 9 * len("".join(lines))
        keys[host, text] = (
            ("line", max(sorted(shared), key=len))
            if is_duplicate
            else ("text", text or "")
        )
    return keys


def distinct_stripped_lines(text: str | None) -> set[str]:
    """Return the distinct non-blank lines, stripped of surrounding whitespace."""
    return {
        line.strip(" \t\r")
        for line in (text or "").split("\n")
        if WORD_PATTERN.search(line)
    }


def strip_boilerplate(
    pages: list[tuple], max_ratio: float, min_pages: int, count_copies=True
) -> list:
    """Return the text of each ``(host, text)`` page with its host's boilerplate lines removed."""
    page_keys = (
        range(len(pages))
        if count_copies
        else map(duplicate_page_keys(pages).get, pages)
    )
    lines_by_page = defaultdict(set)
    for page_key, (host, text) in zip(page_keys, pages):
        lines_by_page[host, page_key] |= distinct_stripped_lines(text)
    pages_per_host = Counter(host for host, _ in lines_by_page)
    pages_per_line = Counter(
        (host, line) for (host, _), lines in lines_by_page.items() for line in lines
    )

    def should_keep(host, line: str) -> bool:
        count = pages_per_line[host, line.strip(" \t\r")]
        return (
            host is None
            or count < min_pages
            or count / pages_per_host[host] <= max_ratio
        )

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for host, text in pages
    ]


def strip_repeated_substrings(
    texts: list[str | None], size: int
) -> list[tuple[list, bytes]]:
    """Remove repeated ``size``-byte substrings and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                removal_mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def find_pattern_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """Return ``(start, kind, end)`` for each match of the three secret patterns, ordered by position."""
    detectors = [
        ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(matches)]


def find_random_tokens(
    text: str, alphabet: str, log_ratios: list[float], threshold: float
) -> list[tuple]:
    """Return the spans of long tokens whose mean log-likelihood ratio exceeds the threshold."""
    spans = []
    for token in re.finditer(f"[{re.escape(alphabet)}]{{16,}}", text):
        states = [0, *(alphabet.index(char) + 1 for char in token[0])]
        scores = [
            log_ratios[prev * (len(alphabet) + 1) + curr]
            for prev, curr in zip(states, states[1:])
        ]
        if sum(scores) / len(scores) > threshold:
            spans.append(token.span())
    return spans


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from the pattern to any substring, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the distinct word shingles, lowercasing ASCII letters only."""
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def near_duplicate_classes(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity and return ``(doc_id, n_shingles, component_id, kept)`` rows."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(shingle_sets.items(), 2)
        if (overlap := len(first & second))
        and 100 * overlap >= threshold_pct * (len(first) + len(second) - overlap)
    ]
    component_ids = components(shingle_sets, edges)
    return sorted(
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, doc_shingles in shingle_sets.items()
    )


def one_edit_apart(first: str, second: str) -> bool:
    """Check whether two words differ by exactly one substituted, inserted or deleted code point."""
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    is_one_longer = len(longer) == len(shorter) + 1
    return is_one_longer and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def spelling_variants(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    """Compare all word pairs and return ``(word, form, root, n, n_near, form_n)`` rows."""
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def shard_loads(sizes: list[int], num_shards: int) -> list[int]:
    """Greedily assign sizes, largest first, to the least-loaded shard and return the shard loads."""
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def enumerate_repairs(rows: list[tuple], inserts_left: int = 2):
    """Yield ``(cost, audit, turns)`` for every edit sequence of ``(role, text, fault)`` rows, valid or not."""
    choices = [
        (3, "I", [(role, "")], rows, inserts_left - 1)
        for role in ("user", "assistant")
        if inserts_left
    ]
    if rows:
        (role, text, fault), rest = rows[0], rows[1:]
        choices.append((4, "D", [], rest, 2))
        if fault in (None, "truncated"):
            penalty = 3 * (fault == "truncated")
            choices.append((penalty, "K", [(role, text)], rest, 2))
            choices += [
                (3 + penalty, "R", [(new_role, text)], rest, 2)
                for new_role in ("user", "assistant")
            ]
    else:
        yield 0, "", []
    for cost, edit_code, turns, *remainder in choices:
        for rest_cost, rest_audit, rest_turns in enumerate_repairs(*remainder):
            yield cost + rest_cost, edit_code + rest_audit, turns + rest_turns


def is_valid_conversation(turns: list[tuple]) -> bool:
    """Check that ``(role, text)`` turns are empty, or user/assistant pairs after an optional system turn."""
    return bool(
        re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in turns))
    )


def min_cost_repair(rows: list[tuple]) -> tuple:
    """Return the cheapest valid repair in ``enumerate_repairs``, using forward DP keyed by the last role."""
    transitions, best = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": (0, "", [])}

    def extend(
        prefixes: dict,
        target: dict,
        edit_cost: int,
        edit_code: str,
        role: str,
        text: str,
    ) -> None:
        for last_role, (cost, audit, turns) in list(prefixes.items()):
            if role[:1] in list(transitions[last_role]):
                candidate = (
                    cost + edit_cost,
                    audit + edit_code,
                    [*turns, (role, text)],
                )
                target[role[0]] = min(candidate, target.get(role[0], candidate))

    for row in [*rows, None]:
        for role in ("user", "assistant", "user"):
            extend(best, best, 3, "I", role, "")
        if row:
            role, text, fault = row
            previous = best
            best = {
                last_role: (cost + 4, f"{audit}D", turns)
                for last_role, (cost, audit, turns) in previous.items()
            }
            for edit_cost, edit_code, new_role in (
                (0, "K", role),
                (3, "R", "user"),
                (3, "R", "assistant"),
            ):
                if fault in (None, "truncated"):
                    extend(
                        previous,
                        best,
                        edit_cost + 3 * (fault == "truncated"),
                        edit_code,
                        new_role,
                        text,
                    )
    return min(repair for repair in best.values() if is_valid_conversation(repair[2]))


def annotate_faults(rows: list[tuple]) -> list[tuple]:
    """Sort a conversation's ``(turn, role, text)`` rows and return them as ``(role, text, fault)``."""
    annotated, seen = [], set()
    sorted_rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    for *_, role, text in sorted_rows:
        words = WORD_PATTERN.findall(text)
        faults = {"blank": not words, "duplicate": (role, text) in seen}
        faults["truncated"] = words and words[-1][-1] not in ".!?"
        annotated.append(
            (
                role,
                text,
                next((name for name, applies in faults.items() if applies), None),
            )
        )
        seen.add((role, text))
    return annotated


def repair_report(rows: list[tuple]) -> tuple:
    """Return one conversation's gaps, three fault counts, invalid role transitions, cost, audit and digest."""
    annotated = annotate_faults(rows)
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    fault_counts = Counter(fault for *_, fault in annotated)
    role_codes = [role[:1] for role, *_ in annotated]
    cost, audit, repaired = min_cost_repair(annotated)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(fault_counts[name] for name in ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au") for a, b in zip(role_codes, role_codes[1:])
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
