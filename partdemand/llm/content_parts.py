"""Parse messages into arrays of typed parts, and map parts to Spark expressions with visitors."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.functions.common import let

# A part populates only the fields relevant to its type. `tokens` is the exact count, if known.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
    "tokens": "int",
}
PARTS = "array<struct<{}>>".format(", ".join(map(" ".join, PART_FIELDS.items())))

ATTACHMENT_TYPES = ("image", "audio", "document")

# Part formats found in chat logs: type aliases, and the JSON keys that wrap an attachment,
# reference it or hold its data inline.
_TYPE_ALIASES = {
    "input_text": "text",
    "output_text": "text",
    "image_url": "image",
    "input_image": "image",
    "audio_url": "audio",
    "input_audio": "audio",
    "file": "document",
    "input_file": "document",
}
_WRAPPER_KEYS = (
    "image",
    "image_url",
    "audio",
    "audio_url",
    "input_audio",
    "file",
    "source",
)
_REFERENCE_KEYS = ("uri", "url", "path", "file_url", "file_id")
_INLINE_DATA_KEYS = ("data", "file_data")
_DATA_URI = r"(?i)\Adata:[^,]*+,"
_DIGEST_SCHEME = "sha256:"


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in an array with a single text part."""
    values = {"type": "text", "text": text}
    fields = (
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def parse_parts(content: Column) -> Column:
    """Parse a message as a JSON array of typed parts, falling back to a single text part.

    References may be nested, as in `{"type": "image_url", "image_url": {"url": ...}}`. Inline data
    is replaced by a `uri` of the form `sha256:<digest>` to keep it out of downstream shuffles. Use
    `extract_inline_payloads` to get the bytes.
    """

    def normalize_part(parsed: Column) -> Column:
        part = parsed["part"]
        aliases = F.create_map(
            *(F.lit(name) for pair in _TYPE_ALIASES.items() for name in pair)
        )
        overrides = {
            "type": F.coalesce(
                F.try_element_at(aliases, F.lower(part["type"])), part["type"]
            ),
            "uri": F.coalesce(_digest_uri(parsed["payload"]), parsed["reference"]),
        }
        return F.struct(
            *(overrides.get(name, part[name]).alias(name) for name in PART_FIELDS)
        )

    return F.coalesce(
        F.transform(_parse_raw_parts(content), normalize_part), text_parts(content)
    )


def extract_inline_payloads(turns: DataFrame, column: str = "text") -> DataFrame:
    """Return each distinct inline `payload` with the `uri` that `parse_parts` assigns to it.

    Base64 is decoded, and other data is kept as is. Payloads are never truncated, and are
    deduplicated map-side before the shuffle. Null and plain-text messages have no payloads, other
    columns are ignored, and empty input returns no rows.
    """
    payloads = F.array_compact(_parse_raw_parts(F.col(column))["payload"])
    distinct_payloads = turns.select(F.explode(payloads).alias("payload")).distinct()
    return distinct_payloads.select(
        _digest_uri(F.col("payload")).alias("uri"), "payload"
    )


def _parse_raw_parts(content: Column) -> Column:
    """Return each raw `part` with its `reference` and `payload`, or null for plain text."""
    json_fields = (
        dict.fromkeys((*_WRAPPER_KEYS, *_REFERENCE_KEYS, *_INLINE_DATA_KEYS), "string")
        | PART_FIELDS
    )
    schema = "array<struct<{}>>".format(", ".join(map(" ".join, json_fields.items())))
    is_array = content.rlike(r"\A\s*\[\s*\{") & content.rlike(r"\]\s*\z")

    def resolve_if_typed(parts: Column) -> Column:
        is_typed = F.forall(parts, lambda part: F.isnotnull(part["type"]))
        return F.when(is_typed, F.transform(parts, _resolve_part_source))

    return let(F.from_json(F.when(is_array, content), schema), resolve_if_typed)


def _resolve_part_source(part: Column) -> Column:
    # Wrappers are parsed as strings, so each is either the reference itself or a JSON object.
    wrapper = F.coalesce(*(part[name] for name in _WRAPPER_KEYS))
    is_object = wrapper.startswith("{")

    def resolve(nested: Column) -> Column:
        def coalesce_fields(names: tuple[str, ...]) -> Column:
            return F.coalesce(
                *(struct[name] for struct in (part, nested) for name in names)
            )

        reference = F.coalesce(
            coalesce_fields(_REFERENCE_KEYS), F.when(~is_object, wrapper)
        )
        inline_data = F.coalesce(
            coalesce_fields(_INLINE_DATA_KEYS),
            F.when(reference.rlike(_DATA_URI), reference),
        )
        payload = let(
            inline_data,
            lambda data: _decode_payload(data, nested["type"].eqNullSafe("text")),
        )
        return F.struct(
            part.alias("part"), reference.alias("reference"), payload.alias("payload")
        )

    schema = ", ".join(
        f"{name} string" for name in ("type", *_REFERENCE_KEYS, *_INLINE_DATA_KEYS)
    )
    return let(F.from_json(F.when(is_object, wrapper), schema), resolve)


def _decode_payload(data: Column, is_text: Column) -> Column:
    body = F.regexp_replace(data, _DATA_URI, "")
    is_base64 = ~is_text & ~data.rlike(f"{_DATA_URI}(?<!;base64,)")
    decoded = F.when(is_base64, F.try_to_binary(body, F.lit("base64")))
    return F.coalesce(decoded, body.cast("binary"))


def _digest_uri(payload: Column) -> Column:
    return F.concat(F.lit(_DIGEST_SCHEME), F.sha2(payload, 256))


class PartVisitor(ABC):
    """Base visitor with one method per part type. `visit` dispatches via a CASE expression."""

    def visit(self, part: Column) -> Column:
        """Dispatch on type. A null or unknown type is a document if `uri` is set, else text."""
        part_type = F.lower(part["type"])
        return (
            F.when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(
                (part_type == "document") | F.isnotnull(part["uri"]),
                self.document(part),
            )
            .otherwise(self.text(part))
        )

    def visit_all(self, parts: Column) -> Column:
        """Visit each non-null part in order, treating a null array as empty."""
        non_null_parts = F.array_compact(F.coalesce(parts, F.array().cast(PARTS)))
        return F.transform(non_null_parts, lambda part: self.visit(part))

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Flattens a part to its `type`, `text`, `uri` and expanded token count, `tokens`.

    Text tokens are estimated from byte length. Images are downscaled to fit `max_image_side` and
    split into square patches. Missing or non-positive sizes default to `max_image_side` for images,
    `default_seconds` for audio and one page for documents. A part's explicit `tokens` value
    overrides the estimate.
    """

    bytes_per_token: float = 4.0
    patch_side: int = 28
    max_image_side: int = 1344
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 1024

    def text(self, part: Column) -> Column:
        n_bytes = F.coalesce(F.octet_length(part["text"]), F.lit(0))
        return _flattened_part("text", part, F.ceil(n_bytes / self.bytes_per_token))

    def image(self, part: Column) -> Column:
        sides = [
            _positive_or_default(part[name], self.max_image_side)
            for name in ("width", "height")
        ]
        longest = F.greatest(*sides, F.lit(self.max_image_side))
        patch_cols, patch_rows = (
            F.ceil(side * self.max_image_side / (longest * self.patch_side))
            for side in sides
        )
        return _flattened_part("image", part, patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        seconds = _positive_or_default(part["seconds"], self.default_seconds)
        return _flattened_part("audio", part, F.ceil(seconds * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return _flattened_part(
            "document",
            part,
            _positive_or_default(part["pages"], 1) * self.tokens_per_page,
        )


def _positive_or_default(size: Column, default: float) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(default).cast("double")


def _flattened_part(part_type: str, part: Column, estimated_tokens: Column) -> Column:
    exact_tokens = F.when(part["tokens"] >= 0, part["tokens"])
    return F.struct(
        F.lit(part_type).alias("type"),
        F.make_valid_utf8(part["text"]).alias("text"),
        part["uri"].alias("uri"),
        F.coalesce(exact_tokens, estimated_tokens).cast("bigint").alias("tokens"),
    )
