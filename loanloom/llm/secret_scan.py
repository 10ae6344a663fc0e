"""Detect credentials and distinguish live secrets from examples by their number of distinct owners.

A tutorial key appears in the repositories of many unrelated owners, whereas a leaked key has a single owner. Candidates
are therefore hashed, and their distinct repositories and owners are counted across the corpus. Only hashes and offsets
are shuffled or stored, never plaintext secrets. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, checkpoint_with_stats
from loanloom.llm.documents import document_key, join_results, text_or_empty
from loanloom.llm.spans import Detector, detect_spans, replace_spans
from loanloom.operators.joins import salted_join

VERDICTS = LIVE, SHARED, EXAMPLE, PLACEHOLDER = (
    "live",
    "shared",
    "example",
    "placeholder",
)

_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_URL_CREDENTIALS_PREFIX = r"://[^\s:/@]{1,64}+:"
_AUTH_SCHEME = r"\b(?:Bearer|Basic)\x20"

# Patterns for the context that precedes the secret within a match, keyed by detector kind.
_CONTEXT_PREFIXES = {
    "assign": _ASSIGNMENT,
    "login": _URL_CREDENTIALS_PREFIX,
    "authorisation": _AUTH_SCHEME,
}

# Published token prefixes for code hosts, chat services, payment services, cloud providers and package indexes.
_VENDOR_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_live_|sk-|AIza|ASIA|npm_|pypi-|hf_"
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|12345678|abcdefgh"


def _strip_prefix(prefix_pattern: str, match: Column) -> Column:
    return F.regexp_replace(match, f"^(?:{prefix_pattern})", "")


# Matches from these detectors are always reported, regardless of ownership.
BASE_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT + "[A-Za-z0-9+/_.=-]++",
        lambda match: F.length(_strip_prefix(_ASSIGNMENT, match)) >= 8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}+", needles=("AKIA",)),
    Detector("hex", "[0-9a-f]{32,}+"),
)

# Broader detectors, whose matches are reported unless classified as an example or a placeholder.
EXTRA_DETECTORS = (
    Detector(
        "vendor",
        rf"(?<![\w-])(?:{_VENDOR_PREFIXES})[\w-]{{16,}}+",
        lambda match: match.rlike("[0-9]"),
    ),
    Detector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", needles=("eyJ",)
    ),
    Detector(
        "login", _URL_CREDENTIALS_PREFIX + r"[^\s/@]{6,128}+(?=@)", needles=("://",)
    ),
    Detector(
        "authorisation",
        _AUTH_SCHEME + r"[\w.~+/=-]{20,}+",
        needles=("Bearer ", "Basic "),
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}+",
        needles=("-----BEGIN",),
    ),
    Detector(
        "opaque",
        r"(?<![\w+/.-])[A-Za-z0-9+/]{32,}+=*+",
        lambda match: match.rlike("[A-Z]")
        & (F.regexp_count(match, F.lit("[0-9]+")) >= 3),
    ),
)

BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
KINDS = BASE_KINDS + tuple(detector.kind for detector in EXTRA_DETECTORS)


def _is_plausible_secret(secret: Column) -> Column:
    """Check that a value is not a placeholder, a plain word or identifier, or a short repeating pattern."""
    return ~(
        secret.rlike(_PLACEHOLDER_PATTERN)
        | secret.rlike(r"^(?:[a-z_.-]++|[A-Z_]++)$")
        | secret.rlike(r"^(.{1,4})\1++$")
    )


def find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return one row per match with the document's ``key``, ``owner`` and ``repository``, the span and secret hash."""
    ownership_columns = F.col(owner).alias("owner"), F.col(repository).alias(
        "repository"
    )
    matches = docs.select(
        document_key().alias("key"),
        *ownership_columns,
        F.inline(detect_spans(text_or_empty(), BASE_DETECTORS + EXTRA_DETECTORS)),
    )
    stripped_values = (
        F.when(F.col("kind") == kind, _strip_prefix(prefix_pattern, F.col("value")))
        for kind, prefix_pattern in _CONTEXT_PREFIXES.items()
    )
    secrets = matches.withColumn("value", F.coalesce(*stripped_values, "value"))
    derived_columns = F.sha2("value", 256).alias("secret_sha256"), _is_plausible_secret(
        F.col("value")
    ).alias("looks_live")
    return secrets.select(
        "key", "owner", "repository", "kind", "start", "end", *derived_columns
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Compute ``n_repositories`` and ``n_owners`` per secret, with partial aggregation before every shuffle."""
    repositories = candidates.select("secret_sha256", "owner", "repository").distinct()
    counts_by_owner = repositories.groupBy("secret_sha256", "owner").count()
    return counts_by_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add ``secrets``, an array of detected spans sorted by start and then in ``KINDS`` order.

    Each span has ``kind``, ``start``, ``end``, ``secret_sha256``, ``n_repositories``, ``n_owners`` and a ``verdict``:

    - ``example``: found across at least ``min_example_owners`` owners and ``min_example_repositories`` repositories;
    - ``placeholder``: not an example, and does not look like a real credential;
    - ``live``: has a single owner, in any number of repositories;
    - ``shared``: has a few owners, as happens with forks.

    Spans of ``BASE_KINDS`` are always reported, others only if live or shared. Nulls count as one owner and as one
    repository per owner. Duplicate rows do not affect the counts. Null texts and texts without secrets get an empty
    array.
    """
    candidates = checkpoint(find_candidates(docs, owner, repository))
    with_counts = salted_join(
        candidates.drop("owner", "repository"),
        count_repositories_and_owners(candidates),
        ["secret_sha256"],
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= min_example_owners)
            & (F.col("n_repositories") >= min_example_repositories),
            EXAMPLE,
        )
        .when(~F.col("looks_live"), PLACEHOLDER)
        .when(F.col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    findings = with_counts.withColumn("verdict", verdict).filter(
        F.col("kind").isin(*BASE_KINDS) | verdict.isin(LIVE, SHARED)
    )
    span = F.struct(
        "kind", "start", "end", "secret_sha256", "n_repositories", "n_owners", "verdict"
    ).alias("span")
    sortable_span = F.struct(
        "start", F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank"), span
    )
    secrets_by_doc = findings.groupBy("key").agg(
        F.sort_array(F.collect_set(sortable_span))["span"].alias("secrets")
    )
    return join_results(docs, checkpoint_with_stats(secrets_by_doc), "left").withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def redact_secrets(
    scanned_docs: DataFrame, verdicts: tuple[str, ...] = (LIVE, SHARED)
) -> DataFrame:
    """Replace secrets that have one of the given verdicts with ``[SECRET]``. Null texts stay null."""
    spans_to_redact = F.filter("secrets", lambda span: span["verdict"].isin(*verdicts))
    return scanned_docs.withColumn(
        "text",
        replace_spans(F.col("text"), spans_to_redact, lambda _: F.lit("[SECRET]")),
    )
