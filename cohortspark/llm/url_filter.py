"""Filter pages with URL allow and block rules, propagating blocks to the aliases of blocked pages.

Redirects and canonical links mark two URLs as the same page. Their connected components form alias groups, and
blocking any URL in a group blocks all members that no rule explicitly allows.
Only built-in DataFrame operations are used.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from cohortspark.llm.components import with_roots
from cohortspark.llm.urls import (
    normalize_url,
    extract_alias_references,
    extract_host,
    extract_path,
    resolve_reference,
)
from cohortspark.operators.joins import merge
from cohortspark.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_RULES = "array<struct<action: string, host: string, path: string>>"
# Broadcast threshold for the rules, whose size is estimated as their text plus a fixed overhead per rule.
_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 128


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(action, host, path)`` rules."""
    rules = list(rules)
    if invalid_actions := {action for action, _, _ in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {invalid_actions}")
    return spark.range(1).select(
        inline(array(*[struct(*map(lit, rule)) for rule in rules]).cast(_RULES))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for every row of ``pages``.

    ``rules`` (``action``, ``host``, ``path``) may be of any size. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest matching rule wins, and allow rules win ties. A page with no
    matching rule is blocked if a rule blocks one of its aliases, reported in ``blocked_alias``, and allowed otherwise.
    Aliases come from the pages' ``html`` and from ``redirects`` (``url``, ``location``), such as a crawler log, and
    need not appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path, has no aliases, and is allowed. Null or empty html
    declares no aliases, and html of any length is searched in full. Duplicate rows get the same verdict. Rules with a
    null field or an unknown action are ignored. Other columns are dropped, and the result is empty if ``pages`` is.
    """
    url, node = col("url"), col("node")
    parsed_columns = (
        extract_host(url),
        extract_path(url),
        normalize_url(url),
        extract_alias_references(col("html")),
    )
    pages = materialize(
        pages.select("page_id", *parsed_columns).toDF(
            "page_id", "host", "path", "node", "aliases"
        ),
        "pages",
    )
    references_df = pages.select(node, explode("aliases").alias("reference"))
    if redirects is not None:
        references_df = references_df.union(
            redirects.select(normalize_url(url), "location")
        )
    edges_df = materialize(
        references_df.select(
            node, resolve_reference(node, col("reference")).alias("alias")
        ),
        "aliases",
    )

    urls_df = (
        pages.select(node)
        .union(edges_df.select("alias"))
        .filter(node.isNotNull())
        .distinct()
    )
    components_df = with_roots(
        materialize(_with_matching_rule(urls_df, rules), "ruled"), edges_df
    )
    blocked_df = (
        components_df.filter(col("action") == BLOCK)
        .groupBy("root")
        .agg(F.min(node).alias("culprit"))
    )
    decisions_df = merge(components_df, blocked_df, "root", salt_hot_keys=True)

    blocked_alias = when(isnull("action"), substr("culprit", lit(len("://") + 1)))
    verdict = coalesce("action", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    joined_df = merge(pages, decisions_df, "node", salt_hot_keys=True)
    return joined_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _with_matching_rule(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its highest-precedence matching ``rule`` and ``action``.

    Each URL first looks up the rule path lengths for its host and parent domains, then joins on its own path prefixes
    of exactly those lengths. This avoids joining a URL to every rule for its domain, however many there are.
    """
    domain = extract_host(concat(lit("://"), "host"))
    rules = rules.filter(
        col("action").isin(ALLOW, BLOCK) & (domain != "") & isnotnull("path")
    )
    rules = rules.select("action", domain.alias("domain"), col("path").alias("prefix"))
    rule = concat("domain", "prefix")
    aggregates = F.max(size(split("domain", r"\."))), F.sum(
        octet_length(rule) + _BYTES_PER_RULE
    )
    max_depth, estimated_bytes = (
        value or 1 for value in rules.agg(*aggregates).first()
    )

    def join_lookup(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
        if estimated_bytes <= _MAX_BROADCAST_BYTES:
            return df.join(broadcast(lookup_df), list(join_keys), "left")
        return merge(
            materialize(df, "lookups"), lookup_df, join_keys, salt_hot_keys=True
        )

    parsed_df = urls_df.select(
        "node",
        extract_host(col("node")).alias("host"),
        extract_path(col("node")).alias("path"),
    )
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefix_lengths_df = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    url_domains_df = join_lookup(
        parsed_df.select("node", "path", explode(domains).alias("domain")),
        prefix_lengths_df,
        "domain",
    )

    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = explode_outer(
        transform(valid_lengths, lambda length: left("path", length))
    ).alias("prefix")
    matches_df = join_lookup(
        url_domains_df.select("node", "domain", prefixes),
        rules.distinct(),
        "domain",
        "prefix",
    )

    precedence = struct(
        F.length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_match = F.max(when(isnotnull("action"), precedence)).alias("deciding")
    return (
        matches_df.groupBy("node")
        .agg(best_match)
        .select("node", "deciding.rule", "deciding.action")
    )
