"""Detect secrets and use owner counts to distinguish leaked credentials from examples.

A value shared by many owners is assumed to be copied from documentation. A random-looking value with
a single owner is probably live, regardless of its repository count. Values are hashed in the task
that reads the text, so plaintext secrets are never shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.functions.sql import literal, quoted
from clickframe.llm.documents import TEXT
from clickframe.llm.spans import let, matches
from clickframe.operators.lookup import Lookup
from clickframe.runtime import materialize_as_parquet

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10


@dataclass(frozen=True)
class SecretRule:
    """Regex rule for detecting one kind of secret.

    The full match of `pattern` is the span. Capture `group` is the secret and needs at least `min_length` characters.
    """

    pattern: str
    only_if: str = "true"
    group: int = 0
    min_length: int = 1
    is_base: bool = False


SECRET_RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        only_if="contains(text, '=') OR contains(text, ':')",
        group=2,
        min_length=6,
        is_base=True,
    ),
    "access": SecretRule(
        "AKIA[A-Z0-9]{16,}", only_if="contains(text, 'AKIA')", is_base=True
    ),
    "hex": SecretRule("[0-9a-f]{24,}", is_base=True),
    "vendor_token": SecretRule(
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)([\w-]{20,})",
        only_if="contains(text, '_') OR contains(text, '-') OR contains(text, 'AIza')",
        group=1,
    ),
    "web_token": SecretRule(
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.([\w-]{16,})",
        "contains(text, '.eyJ')",
        group=1,
    ),
    "bearer": SecretRule(
        r"\bBearer ([\w.~+/=-]{16,})", "contains(text, 'Bearer ')", group=1
    ),
    "url_password": SecretRule(
        r"(?<=://)[^\s:/@]++:([^\s:/@]{6,}+)(?=@)", "contains(text, '://')", group=1
    ),
    "private_key": SecretRule(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        only_if="contains(text, 'PRIVATE KEY')",
        group=1,
    ),
}
BASE_KINDS = tuple(name for name, rule in SECRET_RULES.items() if rule.is_base)

# Substrings commonly found in placeholder values.
_PLACEHOLDER = "(?i)changeme|dummy|example|passw|placeholder|redacted|sample|secret|your[_-]|xxxxx|123456"
_IS_LIKELY_REAL_SECRET = f"""secret NOT RLIKE '{_PLACEHOLDER}' AND secret RLIKE '[0-9]|[a-z][A-Z]'
    AND size(array_distinct(split(secret, ''))) >= least(9, 0.6 * length(secret))"""


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan documents for secrets and return `doc_id` and `findings`, sorted by start offset.

    `repository` and `owner` name the columns that identify each document's source. A finding has
    `start`, `end`, `kind`, `is_base`, `secret_sha256`, the corpus-wide counts of `owners` and
    `repositories` with that secret, and the first `verdict` that applies:

    - 'example': at least `min_example_owners` owners, or multiple owners across at least
      `min_example_repositories` repositories;
    - 'placeholder': the value does not look random;
    - 'live' or 'shared': a single owner or multiple owners, respectively.

    Findings from base rules are always reported; others only if live or shared. A null owner counts as
    one owner, and a null repository as one repository of its owner. Duplicate rows do not affect the
    counts. Null text has no findings.
    """
    texts = docs.selectExpr(
        "doc_id",
        f"{TEXT} AS text",
        f"{quoted(owner)} AS owner",
        f"{quoted(repository)} AS repository",
    )
    candidates_expr = f"concat({', '.join(_extract_candidates(*item) for item in SECRET_RULES.items())}) AS candidates"
    scanned = materialize_as_parquet(
        texts.selectExpr(
            "* EXCEPT (text)",
            candidates_expr,
            "monotonically_increasing_id() AS row_no",
        )
    )
    candidates = scanned.selectExpr("* EXCEPT (candidates)", "inline(candidates)")

    counts_lookup = Lookup.of(
        count_owners_and_repositories(candidates),
        "secret_sha256",
        "struct(owners, repositories)",
    )
    with_counts = counts_lookup.attach(
        candidates, "secret_sha256", "spread", spread_by="row_no"
    ).select("*", "spread.*")
    verdict_expr = f"""CASE
        WHEN owners >= {min_example_owners} OR owners > 1 AND repositories >= {min_example_repositories} THEN 'example'
        WHEN NOT looks_live THEN 'placeholder' WHEN owners = 1 THEN 'live' ELSE 'shared' END"""
    finding_expr = "struct(start, end, kind, is_base, secret_sha256, owners, repositories, verdict)"
    findings_agg = F.expr(
        f"sort_array(collect_list({finding_expr}) FILTER (WHERE is_base OR verdict IN ('live', 'shared')))"
    )
    classified = (
        with_counts.withColumn("verdict", F.expr(verdict_expr))
        .groupBy("row_no", "doc_id")
        .agg(findings_agg.alias("findings"))
    )
    without_candidates = scanned.where("size(candidates) = 0").selectExpr(
        "doc_id", "array() AS findings"
    )
    return classified.drop("row_no").unionByName(without_candidates)


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct `owners` and `repositories` per secret, with partial aggregation before every shuffle."""
    occurrences = candidates.select("secret_sha256", "owner", "repository").distinct()
    counts_by_owner = occurrences.groupBy("secret_sha256", "owner").count()
    return counts_by_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _extract_candidates(name: str, rule: SecretRule) -> str:
    struct_expr = f"""IF(length(secret) < {rule.min_length}, NULL, named_struct(
        'start', m.start, 'end', m.end, 'kind', '{name}', 'is_base', {literal(rule.is_base)},
        'secret_sha256', sha2(secret, 256), 'looks_live', {_IS_LIKELY_REAL_SECRET}))"""
    zipped_expr = f"zip_with(_spans, _secrets, (m, secret) -> {struct_expr})"
    secrets_expr = f"IF(size(_spans) = 0, array(), regexp_extract_all(text, {literal(rule.pattern)}, {rule.group}))"
    candidates_expr = let(
        "_spans",
        matches("text", rule.pattern, rule.only_if),
        let("_secrets", secrets_expr, zipped_expr),
    )
    return f"filter({candidates_expr}, candidate -> candidate IS NOT NULL)"
