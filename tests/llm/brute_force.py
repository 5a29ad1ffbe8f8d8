"""Brute-force Python reference implementations of the LLM data operators."""

import hashlib
import math
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def find_covered_positions(words: list[str], width: int, counts: Counter) -> set[int]:
    repeat_starts = (
        i for i, ngram in enumerate(build_ngrams(words, width)) if counts[ngram] > 1
    )
    return {start + offset for start in repeat_starts for offset in range(width)}


def signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(
        find_covered_positions(words, 3, Counter(build_ngrams(words, 3)))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def expected_warc_records(pages: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        size = len((html or "").encode())
        ids = [
            other_id
            for other_id, _, body in pages
            if body == html and other_id is not None
        ]
        original_id = min(ids, default=None) if size >= 100 else page_id
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append((page_id, size, sha256(html or ""), *type_and_ref))
    return records


def without_repeats(rows: list[tuple], width: int) -> list[tuple]:
    counts = Counter(
        ngram for _, text in rows for ngram in build_ngrams(split_words(text), width)
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = find_covered_positions(words, width, counts)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(build_ngrams(words, min(width, len(words)))) if words else set()


def similar(sets: list[set], threshold_pct: int = 75) -> dict[tuple[int, int], float]:
    pairs = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)) > 0:
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                pairs[i, j] = overlap / (len(a) + len(b) - overlap)
    return pairs


def cluster_near_duplicates(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    sets = [set(map(hash, shingles(text, width))) for _, text in rows]
    clusters = [{idx} for idx in range(len(rows))]
    for i, j in similar(sets, threshold_pct):
        merged = clusters[i] | clusters[j]
        for member in merged:
            clusters[member] = merged
    member_ids = [
        [rows[idx][0] for idx in cluster if rows[idx][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], len(hashes), min(ids, default=None))
        for row, hashes, ids in zip(rows, sets, member_ids)
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_card_number(candidate: str) -> bool:
        reversed_digits = digits(candidate)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * d - 9 * (d > 4) for d in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda phone: 8 <= len(digits(phone)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    cleaned = [
        (turn is not None, turn, role or "", text or "", c)
        for c, turn, role, text in rows
    ]
    conversations = {}
    for *_, role, text, conv_id in sorted(cleaned, key=lambda row: row[:4]):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def expected_trie_nodes(rows: list[tuple], branches: dict[int, tuple]) -> list[tuple]:
    conversations = group_conversations([row for row in rows if row[0] is not None])
    ids_by_prefix, terminal_ids = {}, {}
    for conv_id in sorted({*conversations, *branches}):
        base_id, n_shared = branches.get(conv_id, (None, 0))
        turns = tuple(
            conversations.get(base_id, [])[:n_shared]
            + conversations.get(conv_id, [])[n_shared:]
        )
        terminal_ids.setdefault(turns, []).append(str(conv_id))
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(turns[:depth], []).append(conv_id)
    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_leaves = Counter()
    saved_chars = Counter()
    for path, conv_ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            n_leaves[path[:depth]] += not n_children[path]
            saved_chars[path[:depth]] += (len(conv_ids) - 1) * len(
                path[-1][1] if path else ""
            )
    return [
        (
            conv_ids[0],
            len(path),
            ids_by_prefix[path[:-1]][0] if path else None,
            len(conv_ids),
            n_children[path],
            n_leaves[path],
            saved_chars[path],
            sha256(",".join(terminal_ids.get(path, []))),
        )
        for path, conv_ids in ids_by_prefix.items()
    ]


def expected_sanitised_spans(
    texts: list[str | None],
) -> list[list[tuple[str, int, int]]]:
    """Return each text's sanitised spans under the default policy, testing all term-entity pairs."""
    term_pattern = re.compile(r"[^\W_](?:[^\x20\x09-\x0D]*[^\W_])?")
    text_counts = Counter(text or "" for text in texts)
    terms = {}
    term_index = {}
    entity_index = {}
    for text in text_counts:
        masked_chars = list(text)
        for kind, start, end in find_pii_spans(text):
            entity_index.setdefault((kind, text[start:end].lower()), set()).add(text)
            masked_chars[start:end] = " " * (end - start)
        terms[text] = list(term_pattern.finditer("".join(masked_chars)))
        for term in map(
            str.lower, [*term_pattern.findall(text), *(m[0] for m in terms[text])]
        ):
            for form in (term, f"{term[:3]}*"):
                term_index.setdefault(form, set()).add(text)

    @cache
    def discloses(form: str, entity: tuple) -> bool:
        shared = term_index[form] & entity_index[entity]
        n_joint, n_term, n_entity = (
            sum(map(text_counts.get, docs))
            for docs in (shared, term_index[form], entity_index[entity])
        )
        pmi = math.log2(n_joint * len(texts) / (n_term * n_entity))
        is_significant = (len(shared) - 1) * pmi > math.log2(100)
        return is_significant and pmi > 0.9 * math.log2(len(texts) / n_entity)

    def find_spans(text: str) -> list[tuple]:
        entities = {
            (kind, text[start:end].lower()) for kind, start, end in find_pii_spans(text)
        }
        term_spans = []
        for match in terms[text] if entities else ():
            term = match[0].lower()
            if any(discloses(term, entity) for entity in entities):
                has_safe_stem = len(term) > 3 and not any(
                    discloses(f"{term[:3]}*", e) for e in entities
                )
                term_spans.append(
                    ("generalised" if has_safe_stem else "removed", *match.span())
                )
        return find_pii_spans(text) + sorted(term_spans)

    return [find_spans(text or "") for text in texts]


def solve_bounded_raking(
    cells: dict[tuple, float], targets: list[dict], budget: float
) -> dict:
    """Return each cell's sampling probability, solving every raking factor by bisection."""
    tokens = np.array(list(cells.values()), float)
    rates = np.ones(len(cells))
    for _ in range(150):
        for axis, shares in enumerate(targets):
            for value, share in shares.items():
                mask = np.array([cell[axis] == value for cell in cells])
                low = -4.0
                high = 4.0
                for _ in range(35):
                    mid = (low + high) / 2
                    sampled_tokens = tokens[mask] @ np.minimum(rates[mask] * 2**mid, 1)
                    low, high = (
                        (mid, high) if sampled_tokens < share * budget else (low, mid)
                    )
                rates[mask] *= 2**low
    return dict(zip(cells, np.minimum(rates, 1)))


def compute_tempered_shares(
    cells: dict[tuple, float], axis: int, exponent: float, max_boost: float
) -> tuple:
    """Return each value's target share and the largest sample size feasible at those shares."""
    totals = Counter()
    for cell, tokens in cells.items():
        totals[cell[axis]] += tokens
    max_total = max(totals.values())
    weights = {
        value: n * min((max_total / n) ** (1 - exponent), max_boost)
        for value, n in totals.items()
    }
    shares = {
        value: weight / sum(weights.values()) for value, weight in weights.items()
    }
    return shares, min(totals[value] / share for value, share in shares.items())


def compute_calibrated_decisions(
    rows: list[dict], labels: dict[int, bool]
) -> dict[int, bool]:
    """Return whether to keep each document, at 5% risk and 95% confidence across all strata."""

    def compute_scores(row: dict) -> tuple[int, ...]:
        words, chars = row["n_words"], row["word_chars"]
        ratios = [
            (row["n_symbols"], chars),
            (row["n_dup_lines"], row["n_lines"]),
            (words, chars),
        ]
        ratios += [(row["n_repeat_words"], words), (row["n_capital_words"], words)]
        return tuple(
            1000 * a // max(b, 1) for a, b in [*ratios, (chars - words, chars)]
        )

    examples = {}
    for row in rows:
        if row["doc_id"] in labels and not row["base_failed"]:
            key = row["stratum"][0], row["text_hash"], compute_scores(row)
            examples[key] = examples.get(key, False) or labels[row["doc_id"]]
    train_set, holdouts = [], {}
    for (stratum, text_hash, scores), good in examples.items():
        (holdouts.setdefault(stratum, []) if text_hash % 3 else train_set).append(
            (scores, good)
        )

    @cache
    def count_rejections(rule: int) -> list[Counter]:
        return [
            Counter(good for scores, good in train_set if scores[rule] > cutoff)
            for cutoff in range(1001)
        ]

    def fit_cutoff(rule: int, risk_fraction: float) -> int:
        budget = risk_fraction * 0.05 * sum(good for _, good in train_set)
        gains = [
            (counts[False] - counts[True]) * (counts[True] <= budget)
            for counts in count_rejections(rule)
        ]
        max_gain = max(gains)
        best_cutoffs = [cutoff for cutoff, gain in enumerate(gains) if gain == max_gain]
        return best_cutoffs[len(best_cutoffs) // 2] if max_gain > 0 else 1000

    def is_rejected(cutoffs: list[int], scores: tuple) -> bool:
        return any(score > cutoff for score, cutoff in zip(scores, cutoffs))

    cutoffs_by_stratum = {}
    for stratum, holdout in holdouts.items():
        n, best_gain = sum(good for _, good in holdout), -math.inf
        for risk_fraction in (0, *(2**power / 64 for power in range(7))):
            cutoffs = [fit_cutoff(rule, risk_fraction) for rule in range(6)]
            rejected = Counter(
                good for scores, good in holdout if is_rejected(cutoffs, scores)
            )
            p_value = sum(
                math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                for k in range(rejected[True] + 1)
            )
            if p_value > 0.05 / len(holdouts):
                break
            if rejected[False] - rejected[True] > best_gain:
                cutoffs_by_stratum[stratum], best_gain = (
                    cutoffs,
                    rejected[False] - rejected[True],
                )
    return {
        row["doc_id"]: not row["base_failed"]
        and not is_rejected(
            cutoffs_by_stratum.get(row["stratum"][0], []), compute_scores(row)
        )
        for row in rows
    }
