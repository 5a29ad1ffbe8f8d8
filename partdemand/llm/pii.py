"""Redact PII and the terms that would let a reader of the corpus infer it.

Implements C-sanitisation (Sánchez and Batet, 2016). A protected entity c carries IC(c) = -log p(c)
bits, of which a term t discloses PMI(c; t) = log p(c | t) / p(c). If that fraction exceeds a
threshold, the term is generalised, or removed if its generalisation still exceeds it. All
probabilities are estimated from document frequencies over the whole corpus.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    map_slices,
    map_to_rows,
    map_to_struct,
    slice_batches,
    sorted_distinct,
    iter_tuples,
)
from partdemand.llm.frames import (
    fields,
    pack_columns,
    stage,
    valid_text,
    unpack_columns,
)
from partdemand.llm.identifiers import PREFILTER_PATTERN, canonicalize, find_identifiers
from partdemand.llm.words import Words
from partdemand.operators.joins import lookup

REMOVED = "[REDACTED]"
SPANS = "array<struct<kind: string, start: int, end: int, replacement: string>>"

# A term is a word with leading and trailing punctuation stripped.
_TERM = re.compile(r"[^\W_](?:[^\x20\x09-\x0D]*[^\W_])?")
_STEM_LENGTH = 3
# A text with more entity groups (`circle`) than this is treated as a directory, like a contact
# list. This affects performance only, not the result.
_CROWD = 16


@dataclass(frozen=True)
class Policy:
    """The entities to protect and the disclosure thresholds to enforce.

    All direct identifiers are protected, as is each single word in `protected_terms`. A term
    co-occurs with an entity if both appear in the same text, at any distance. It discloses the
    entity if it reveals more than a `max_disclosure` fraction of the entity's bits. Such terms are
    sanitised in the texts that mention the entity, or in all texts if `everywhere` is set, which is
    safer but also modifies texts that mention no entity.

    Every word in a text trivially co-occurs with that text's entities, so the first co-occurrence
    is not evidence, regardless of corpus size. Each additional distinct text adds the pair's PMI to
    the evidence, which must bring the probability of a coincidence below `max_chance`.
    """

    max_disclosure: float = 0.9
    max_chance: float = 0.01
    protected_terms: frozenset[str] = frozenset()
    everywhere: bool = False

    def __post_init__(self):
        object.__setattr__(
            self, "protected_terms", frozenset(map(str.lower, self.protected_terms))
        )


def sanitize(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add the `spans` to redact and the `sanitized_text`, overwriting columns with those names.

    A span has a `kind`, `start` and `end` offsets in code points, and a `replacement`. Identifiers
    are listed first, then 'protected' terms, then disclosing terms, which are either 'generalised'
    (truncated to a stem) or 'removed'. Texts that the policy cannot affect are never shuffled. A
    null text stays null and has no spans. Duplicate rows count towards the probabilities, but only
    once as evidence. Long texts are not truncated, and empty input produces empty output.
    """
    mentions = _extract_mentions(documents, policy)
    text_terms = mentions.selectExpr("text_hash", "explode(terms) AS term")
    text_entities = _recurring_entities(mentions)
    matches = lookup(
        text_terms,
        _find_disclosures(documents, mentions, text_entities, policy),
        "term",
    )
    if not policy.everywhere:
        matches = matches.join(text_entities, ["text_hash", "circle"], "left_semi")
    flagged = matches.groupBy("text_hash").agg(F.collect_set("term").alias("risky"))

    packed = pack_columns(documents, text_hash=F.xxhash64(valid_text()))
    is_candidate = _may_need_redaction(valid_text("row.text"), policy)
    result_col = map_to_struct(
        lambda: partial(_sanitize_batch, policy=policy),
        f"spans {SPANS}, sanitized_text string",
        text=valid_text("row.text"),
        risky=F.col("risky"),
    )
    sanitized = packed.filter(is_candidate).join(
        stage(flagged, "flagged"), "text_hash", "left"
    )
    sanitized = sanitized.select("row", result_col.alias("result"))
    default_cols = {"spans": F.array().cast(SPANS), "sanitized_text": F.col("row.text")}
    passthrough = unpack_columns(packed.filter(~is_candidate), default_cols)
    return unpack_columns(sanitized, fields("result", *default_cols)).union(passthrough)


def disclosing_terms(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each `term` or stem that discloses an `entity`, with its `bits` out of `entity_bits`.

    Use this table to tune a policy. Entities are identified only by a hash. Among entities that
    co-occur with a term only in the same directory texts, just the rarest is reported.
    """
    mentions = _extract_mentions(documents, policy)
    text_entities = _recurring_entities(mentions)
    entities = text_entities.select("circle", "entity").distinct()
    disclosures = _find_disclosures(documents, mentions, text_entities, policy).join(
        entities, "circle"
    )
    return disclosures.select("term", "entity", "bits", "entity_bits")


def _may_need_redaction(text: Column, policy: Policy) -> Column:
    needs_identifier = not (policy.protected_terms or policy.everywhere)
    return text.rlike(PREFILTER_PATTERN) if needs_identifier else text != ""


def _extract_mentions(documents: DataFrame, policy: Policy) -> DataFrame:
    """Return the row count (`copies`), `terms` and `entities` of each distinct text to sanitise.

    `attached` holds the terms that only appear once an identifier is stripped from their word.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for text_hash, copies, text in iter_tuples(slice_batches(batches)):
            mentions, terms = _read(text, policy)
            keys = {
                f"{kind}:{canonicalize(kind, text[start:end])}"
                for kind, start, end in mentions
            }
            if keys or policy.everywhere:
                forms = _terms_and_stems(term[0] for term in terms)
                attached = forms - _terms_and_stems(_TERM.findall(text))
                entities = [xxhash.xxh3_128_hexdigest(key.encode()) for key in keys]
                yield text_hash, copies, list(forms), list(attached), entities

    candidates = (
        documents.filter(_may_need_redaction(valid_text(), policy))
        .groupBy(F.xxhash64(valid_text()).alias("text_hash"))
        .agg(F.count("*").alias("copies"), F.first(valid_text()).alias("text"))
    )
    parsed = map_to_rows(
        candidates,
        parse_partition,
        "text_hash bigint, copies bigint, terms array<string>,"
        " attached array<string>, entities array<string>",
        rows_per_batch=256,
    )
    return stage(parsed, "mentions")


def _recurring_entities(mentions: DataFrame) -> DataFrame:
    """Return each text's recurring entities with their document count (`n_entity`) and `circle`.

    A `circle` identifies a group of entities that occur in exactly the same texts. The same terms
    disclose them all, so a long address list is joined to its terms once instead of per address.
    """
    text_entities = mentions.selectExpr(
        "text_hash", "copies", "explode(entities) AS entity"
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        F.bit_xor("text_hash").alias("circle"),
        F.count("*").alias("texts"),
    )
    recurring = entity_stats.filter("texts > 1").drop("texts")
    return stage(lookup(text_entities.drop("copies"), recurring, "entity"), "named")


def _find_disclosures(
    documents: DataFrame, mentions: DataFrame, named: DataFrame, policy: Policy
) -> DataFrame:
    """Return each `term` paired with every entity group (`circle`) that it discloses."""
    n_both, n_term, n_entity = map(F.col, ("n_both", "n_term", "n_entity"))
    n_documents = documents.count()
    entity_bits = F.log2(n_documents / n_entity)
    max_pmi = policy.max_disclosure * entity_bits
    pmi = entity_bits + F.log2(n_both / n_term)
    evidence = (F.col("texts") - 1) * pmi
    # Since n_both <= n_entity, terms that are too common can be pruned before counting pairs.
    could_disclose = entity_bits + F.log2(n_entity / n_term) > max_pmi

    text_terms = mentions.join(named, "text_hash", "left_semi")
    text_terms = text_terms.selectExpr("text_hash", "copies", "explode(terms) AS term")
    text_terms = stage(
        lookup(text_terms, _term_counts(documents, mentions), "term"), "held-terms"
    )
    return (
        _co_occurrences(text_terms.filter("n_term > copies"), named, could_disclose)
        .filter((pmi > max_pmi) & (evidence > -math.log2(policy.max_chance)))
        .groupBy("term", "circle", entity_bits.alias("entity_bits"))
        .agg(F.max(pmi).alias("bits"))
    )


def _co_occurrences(
    held: DataFrame, named: DataFrame, could_disclose: Column
) -> DataFrame:
    """Count the documents (`n_both`) and distinct `texts` in which terms and groups co-occur.

    `held` contains the terms of each text and `named` contains its entities and their groups.

    Joining every name in a directory text to every address would be quadratic. Groups that occur
    in the same directories therefore share a `roster` key, and directory co-occurrences are counted
    once per key. That count is added to the pairs that also co-occur elsewhere. Directory-only
    pairs are returned just for the key's rarest group: a term that discloses any of the groups
    also discloses this one, in the same texts.
    """
    groups = named.drop("entity").distinct()
    directories = groups.groupBy("text_hash").count().filter(F.col("count") > _CROWD)
    directories = directories.selectExpr("text_hash", "true AS listed")
    groups = lookup(groups, directories, "text_hash", "left")
    dir_keys = (
        groups.filter("listed")
        .groupBy("circle")
        .agg(F.bit_xor("text_hash").alias("roster"))
    )
    groups = stage(lookup(groups, dir_keys, "circle", "left"), "circles")

    def count_pairs(pairs: DataFrame, *keys: str) -> DataFrame:
        aggregates = F.sum("copies").alias("n_both"), F.count("*").alias("texts")
        return pairs.groupBy("term", "n_term", "roster", *keys).agg(*aggregates)

    dir_groups = groups.filter("listed")
    dir_counts = count_pairs(
        held.join(dir_groups.select("text_hash", "roster").distinct(), "text_hash")
    )
    non_dir_pairs = held.join(groups.filter("listed IS NULL"), "text_hash").filter(
        could_disclose
    )
    dir_totals = dir_counts.selectExpr(
        "term", "roster", "n_both listed_both", "texts listed_texts"
    )
    combined_counts = (
        count_pairs(non_dir_pairs, "circle", "n_entity")
        .join(dir_totals, ["term", "roster"], "left")
        .withColumn("n_both", F.expr("n_both + coalesce(listed_both, 0)"))
        .withColumn("texts", F.expr("texts + coalesce(listed_texts, 0)"))
    )
    rarest = dir_groups.groupBy("roster").agg(
        F.min(F.struct("n_entity", "circle")).alias("rarest")
    )
    dir_only_counts = lookup(dir_counts, rarest.select("roster", "rarest.*"), "roster")
    return dir_only_counts.union(combined_counts.select(*dir_only_counts.columns))


def _term_counts(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    texts = documents.select(valid_text().alias("text"))
    counts = map_slices(texts, lambda: _document_counts, "term string, count bigint")
    attached = mentions.selectExpr("explode(attached)", "copies")
    return counts.union(attached).groupBy("term").agg(F.sum("count").alias("n_term"))


def _document_counts(batch: pa.RecordBatch) -> Columns:
    """Compute the document frequency of each term and stem within a batch."""
    words = Words.of(batch["text"])
    matches = map(_TERM.search, words.vocabulary.to_numpy(zero_copy_only=False))
    forms = [_term_and_stem(match[0]) if match else ("", "") for match in matches]
    row_indices, terms, counts = words.owners, [], []
    for level in (0, 1):
        encoded = pa.array(
            [pair[level] for pair in forms], pa.string()
        ).dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)[words.ids]
        terms.append(encoded.dictionary)
        counts.append(np.bincount(sorted_distinct(term_ids << 32 | row_indices) >> 32))
    return {"term": pa.concat_arrays(terms), "count": np.concatenate(counts)}


def _term_and_stem(written: str) -> tuple[str, str]:
    """Return the lowercased term and its generalised stem, e.g. `902*` for postal code `90210`."""
    term = written.lower()
    return term, term[:_STEM_LENGTH] + "*"


def _terms_and_stems(written: Iterable[str]) -> set[str]:
    return set(chain.from_iterable(map(_term_and_stem, set(written))))


def _read(
    text: str, policy: Policy
) -> tuple[list[tuple[str, int, int]], list[re.Match]]:
    """Parse a text into mentions of protected entities and the terms between them."""
    mentions, terms, position = list(find_identifiers(text)), [], 0
    for start, end in [*sorted(span[1:] for span in mentions), (len(text), len(text))]:
        terms += _TERM.finditer(text, position, start)
        position = max(position, end)
    if not policy.protected_terms:
        return mentions, terms
    is_protected = [term[0].lower() in policy.protected_terms for term in terms]
    mentions += [
        ("protected", *term.span()) for term, flag in zip(terms, is_protected) if flag
    ]
    return mentions, [term for term, flag in zip(terms, is_protected) if not flag]


def _sanitize_batch(batch: pa.RecordBatch, policy: Policy) -> Columns:
    all_spans, texts = [], []
    for text, risky in iter_tuples([batch]):
        mentions, terms = _read(text, policy)
        spans = [
            (kind, start, end, f"[{kind.upper()}]") for kind, start, end in mentions
        ]
        spans += sorted(_disclosing_spans(terms, set(risky))) if risky else []
        all_spans.append(spans)
        texts.append(_replace_spans(text, spans))
    return {"spans": all_spans, "sanitized_text": texts}


def _disclosing_spans(terms: list[re.Match], risky: set[str]) -> Iterator[tuple]:
    for match in terms:
        term, stem = _term_and_stem(match[0])
        if term in risky and (stem in risky or len(term) <= _STEM_LENGTH):
            yield "removed", *match.span(), REMOVED
        elif term in risky:
            yield "generalised", *match.span(), match[0][:_STEM_LENGTH] + "*"


def _replace_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span in the text. Overlapping spans are merged and use the first replacement."""
    parts, position = [], 0
    for _, start, end, replacement in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += text[position:start], replacement
        position = max(position, end)
    return "".join(parts) + text[position:]
