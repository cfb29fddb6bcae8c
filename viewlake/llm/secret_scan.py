"""Secret scanning by corpus-wide ownership frequency, using built-in Spark functions.

Regexes find candidate secrets. Their values are hashed, and distinct repositories and owners are
counted per hash across the corpus. A value shared by many owners is assumed to be copied from
documentation; a random-looking value with few owners is likely a live credential. Extracted values
are never shuffled or stored in plaintext.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from viewlake.functions.json_text import evaluate_once
from viewlake.llm.selection import split_by_ids
from viewlake.llm.texts import sanitize_text
from viewlake.session import materialize

PLACEHOLDER = "<SECRET>"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret.

    `value_group` captures the secret value, which must end the match and have at least `min_length`
    characters. Matches from `base` detectors are always reported; others are reported only if
    classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    base: bool = False


# Three generic secret patterns, followed by well-known token and key formats.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector("service", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}"),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=-]{20,})", value_group=1),
    Detector("url", r"://[^\s/:@]++:([^\s/@]{6,}+)(?=@)", value_group=1),
    Detector(
        "private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]{40,})", value_group=1
    ),
)
# Substrings that indicate a dummy value.
_DUMMY_VALUE_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|12345678"
)


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds for classifying a value as `example`, `live` or `weak`.

    A value is an `example` if it has at least `example_owners` owners, or multiple owners and at
    least `example_repositories` repositories. Otherwise it is `live` if it has at least
    `min_distinct_chars` distinct characters, includes a non-letter and doesn't match the dummy
    value pattern. All other values are `weak`.
    """

    example_owners: int = 3
    example_repositories: int = 20
    min_distinct_chars: int = 8


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return one row per detected secret. `repository` and `owner` are column names in `docs`.

    `doc_id` and `text_hash` identify the document. `start` and `end` are zero-based, end-exclusive
    code point offsets. They span the whole match for base detectors, including an assignment's key,
    and only the value for other detectors. The value begins at `value_start` and is described by
    `kind`, `base`, `value_sha256`, `n_repositories`, `n_owners` and `verdict`. Matches of the same
    kind are leftmost and non-overlapping.

    Null and empty texts have no secrets. Duplicate rows count once. Null owners count as a single
    owner, so unknown ownership alone never makes a value an example. An owner's null repositories
    likewise count as one.
    """
    candidates = materialize(
        _find_candidates(docs, repository, owner, rules), "secret-candidates"
    )
    # Partial aggregation before each shuffle keeps very common values from becoming hot keys.
    ownership_counts = (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    is_example = (col("n_owners") >= rules.example_owners) | (
        (col("n_owners") > 1) & (col("n_repositories") >= rules.example_repositories)
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("weak")
    )
    return (
        candidates.drop("owner", "repository")
        .distinct()
        .join(ownership_counts, "value_sha256")
        .withColumn("verdict", verdict)
        .filter("base OR verdict = 'live'")
        .drop("looks_live")
    )


def scan_documents(
    docs: DataFrame,
    repository: str,
    owner: str,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return each row's `doc_id` and `secrets` from `find_secrets`, sorted by start and kind."""
    scanned = _with_secrets(
        docs, "doc_id", find_secrets(docs, repository, owner, rules)
    )
    return scanned.select("row.doc_id", "secrets")


def redact_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Redact every non-example secret in `text`, preserving all rows and columns of `docs`.

    Overlapping secrets are replaced by a single placeholder. Null text stays null.
    """
    secrets = find_secrets(docs, repository, owner, rules).filter(
        "verdict != 'example'"
    )
    secrets = materialize(secrets, "secrets")
    candidate_docs, clean_docs = split_by_ids(docs, secrets)
    scanned = _with_secrets(candidate_docs, "*", secrets)
    redacted = _redact_text(sanitize_text("row.text"))
    new_text = when(size("secrets") > 0, redacted).otherwise(col("row.text"))
    redacted_rows = scanned.select(col("row").withField("text", new_text).alias("row"))
    return clean_docs.union(redacted_rows.select("row.*"))


def _redact_text(text: Column) -> Column:
    """Join the text segments around `secrets`, using the placeholder as the separator.

    Starts and ends are sorted independently, and a segment is emitted only where a start is at or
    after the preceding end. This merges overlapping spans.
    """

    def extract_segments(parts: Column) -> Column:
        def slice_between(prev_end: Column, start: Column) -> Column:
            characters = F.slice(parts.characters, prev_end + 1, start - prev_end)
            return when(start >= prev_end, array_join(characters, ""))

        return zip_with(parts.ends, parts.starts, slice_between)

    parts = struct(
        split(text, "").alias("characters"),
        array_prepend(sort_array("secrets.end"), 0).alias("ends"),
        array_append(sort_array("secrets.value_start"), length(text)).alias("starts"),
    )
    return array_join(evaluate_once(parts, extract_segments), PLACEHOLDER)


def _extract_matches(detector: Detector) -> Column:
    """Extract a detector's matches from `text`: each `match`, its `value` and preceding `gap`."""
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.value_group).alias("value"),
        split("text", pattern).alias("gap"),
    )
    return struct(
        lit(detector.kind).alias("kind"),
        lit(DETECTORS.index(detector)).alias("kind_order"),
        lit(detector.base).alias("base"),
        lit(detector.min_length).alias("min_length"),
        when(rlike("text", pattern), matches).alias("matches"),
    )


def _find_candidates(
    docs: DataFrame, repository: str, owner: str, rules: OwnershipRules
) -> DataFrame:
    """Return candidate secrets, with offsets from a running sum of gap and match lengths."""
    key_cols = [
        "doc_id",
        "text_hash",
        "repository",
        "owner",
        "kind",
        "kind_order",
        "base",
    ]
    value = col("found.value")
    looks_live = (
        (size(array_distinct(split(value, ""))) >= rules.min_distinct_chars)
        & value.rlike("[^A-Za-z]")
        & ~value.rlike(_DUMMY_VALUE_PATTERN)
    )
    matches = (
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            sanitize_text().alias("text"),
        )
        .select("*", inline(array(*map(_extract_matches, DETECTORS))))
        .select(*key_cols, "min_length", posexplode("matches").alias("number", "found"))
        .filter(value.isNotNull())
        .select(
            *key_cols,
            "min_length",
            "number",
            length("found.gap").alias("gap"),
            length("found.match").alias("length"),
            length(value).alias("value_length"),
            sha2(value, 256).alias("value_sha256"),
            looks_live.alias("looks_live"),
        )
        .distinct()
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*key_cols).orderBy("number")
    )
    return (
        matches.withColumn("end", end.cast("int"))
        .filter("value_length >= min_length")
        .select(
            *key_cols,
            (col("end") - expr("if(base, length, value_length)")).alias("start"),
            (col("end") - col("value_length")).alias("value_start"),
            "end",
            "value_sha256",
            "looks_live",
        )
    )


def _with_secrets(docs: DataFrame, columns: str, secrets: DataFrame) -> DataFrame:
    """Return each input row's `columns` as a `row` struct, along with its sorted `secrets`."""
    secret = struct(
        "start", "kind_order", "kind", "value_start", "end", "base", "verdict"
    )
    doc_secrets = secrets.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_list(secret)).alias("secrets")
    )
    rows = docs.select(struct(columns).alias("row"), xxhash64("text").alias("hash"))
    join_condition = col("row.doc_id").eqNullSafe(doc_secrets.doc_id) & (
        rows.hash == doc_secrets.text_hash
    )
    return rows.join(doc_secrets, join_condition, "left").select(
        "row", coalesce("secrets", array()).alias("secrets")
    )
