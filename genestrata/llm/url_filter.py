"""Filtering pages with allow and block rules applied to their URLs and URL aliases.

A blocked page can reappear through mirrors, short links and old domains. Redirects and canonical
links connect these aliases, so each connected component of the alias graph is treated as one page.
A block on any of its URLs propagates to the others, except those that a rule explicitly allows.

Only built-in Spark functions are used, and only URLs are shuffled. The rules table can be any size:
rules are matched with equi-joins, so a URL is joined only to those of its host's rules that match.
Verdicts are attached with salted joins to handle skew from URLs with many pages and components with
many URLs.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    when,
)

from genestrata.graph.components import connected_components
from genestrata.graph.model import Graph
from genestrata.llm import rows, tasks, web_links
from genestrata.operators.cleaning import stack
from genestrata.operators.joins import join_lookup_salted
from genestrata.operators.scratch import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rules_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def _validate_and_merge_rules(rules_df: DataFrame) -> DataFrame:
    """Validate verdicts and deduplicate by ``host, path``. ``allows`` is true if any rule allows."""
    verdict = col("verdict")
    verdict_error = raise_error(
        format_string(f"a rule must {ALLOW} or {BLOCK}; got %s", verdict)
    )
    is_allow_rule = when(verdict.isin(ALLOW, BLOCK), verdict == ALLOW).otherwise(
        verdict_error
    )
    return (
        rows.project_with_row(rules_df, verdict="string", host="string", path="string")
        .filter(verdict.isNotNull() & (col("host") != ""))
        .groupBy(
            web_links.lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max(is_allow_rule).alias("allows"))
    )


def _match_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each distinct ``address`` with its longest matching ``rule`` and ``allows`` flag."""
    label_count = size(split("host", r"\."))
    rules_df, metrics = materialize_measured(
        _validate_and_merge_rules(rules_df), labels=F.max(label_count)
    )
    hosts_df = materialize(
        rules_df.groupBy("host").agg(collect_set(length("path")).alias("lengths"))
    )
    depths = range(1, (metrics["labels"] or 1) + 1)
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in depths))
    )
    rule = concat("host", "path")
    matches_df = (
        addresses_df.withColumn("host", web_links.extract_host("address"))
        .withColumn("host", explode(host_suffixes))
        .join(hosts_df, "host")
        .withColumn("path", web_links.extract_path("address"))
        .withColumn(
            "length", explode(F.filter("lengths", lambda n: n <= length("path")))
        )
        .select("address", "host", left("path", "length").alias("path"))
        .join(rules_df, ["host", "path"])
        .select(
            "address", struct(length(rule), label_count, rule.alias("rule"), "allows")
        )
    )
    candidates_df = stack([addresses_df, matches_df.toDF("address", "best")])
    best_match_df = candidates_df.groupBy("address").agg(F.max("best").alias("best"))
    return best_match_df.select("address", "best.rule", "best.allows")


def _build_alias_graph(
    pages_df: DataFrame, redirects_df: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return every referenced ``address`` and the edges between addresses that are aliases."""
    aliases_df = web_links.extract_html_aliases(
        rows.project_with_row(pages_df, url="string", html="string")
    )
    if redirects_df is not None:
        projected_df = rows.project_with_row(
            redirects_df, url="string", location="string"
        )
        aliases_df = aliases_df.union(web_links.extract_redirect_aliases(projected_df))
    aliases_df = materialize(aliases_df).dropna(subset="address")
    links_df = aliases_df.select("address", explode("aliases").alias("alias"))
    raw_addresses_df = aliases_df.select("address").union(links_df.select("alias"))
    normalized_df = raw_addresses_df.withColumn(
        "alias", web_links.normalize_url("address")
    )
    normalized_df = normalized_df.filter("address != alias")
    edges_df = (
        links_df.filter("address != alias")
        .union(normalized_df)
        .select(
            least("address", "alias").alias("a"),
            greatest("address", "alias").alias("b"),
        )
        .distinct()
    )
    return raw_addresses_df.union(normalized_df.select("alias")), edges_df.withColumn(
        "weight", lit(1.0)
    )


def _compute_verdicts(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None
) -> DataFrame:
    """Return ``address, rule, verdict, alias_group, blocked_by`` for all pages and their aliases."""
    addresses_df, edges_df = _build_alias_graph(pages_df, redirects_df)
    matches_df = materialize(_match_rules(addresses_df, rules_df))
    components_df = connected_components(Graph.from_edges(edges_df))
    members_df = materialize(
        components_df.select("name", "group").toDF("address", "alias_group")
    )
    blocked_groups = members_df.join(
        matches_df.filter(~col("allows")), "address"
    ).groupBy("alias_group")
    causes_df = blocked_groups.agg(F.min("address").alias("cause"))
    is_allowed = coalesce("allows", isnull("cause"))
    member_causes_df = join_lookup_salted(
        members_df, causes_df, "alias_group", salt=["address"]
    )
    return matches_df.join(member_causes_df, "address", "left").select(
        "address",
        "rule",
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        "alias_group",
        when(isnull("rule"), col("cause")).alias("blocked_by"),
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Classify pages (``page_id, url, html``) using rules (``verdict, host, path``).

    A rule matches a URL on its host or any subdomain if the rule's path is a prefix of the URL's.
    The longest matching rule wins; ties go to the more specific host, then to ``allow``. A URL with
    no matching rule is blocked if any of its aliases has a blocking rule, and allowed otherwise.
    Aliases are transitive and undirected. They come from canonical links, refreshes, crawler
    redirects in ``redirects_df`` (``url, location``), and URL variants that browsers treat as
    equivalent, such as an explicit ``:443``.

    Returns one row per input row: ``page_id, host, path, rule, verdict``, plus ``alias_group``
    (the smallest URL among its aliases, if it has any) and ``blocked_by`` (the URL that caused
    the block, if it is not the page's own).

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    A null ``html`` yields no aliases, and HTML of any length is scanned in full. Rows with null or
    duplicate ids are classified normally, and rows with the same URL get the same verdict. Rules
    with a null verdict or a null or empty host are ignored, and a null path matches all paths.
    Other columns are ignored. An empty rules table allows everything, and empty input returns no
    rows.
    """
    verdicts_df = tasks.run_job(
        pages_df.sparkSession,
        lambda: _compute_verdicts(pages_df, rules_df, redirects_df),
    )
    projected_df = rows.project_with_row(pages_df, page_id="long", url="string")
    keyed_df = projected_df.withColumn("address", web_links.address_of(col("url")))
    return join_lookup_salted(
        keyed_df, verdicts_df, "address", salt=["page_id", "url"]
    ).select(
        "page_id",
        web_links.extract_host("url").alias("host"),
        web_links.extract_path("url").alias("path"),
        "rule",
        coalesce("verdict", lit(ALLOW)).alias("verdict"),
        "alias_group",
        "blocked_by",
    )


def drop_blocked(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all input columns."""

    def find_blocked_addresses() -> DataFrame:
        return _compute_verdicts(pages_df, rules_df, redirects_df).filter(
            col("verdict") == BLOCK
        )[["address"]]

    projected_df = rows.project_with_row(pages_df, url="string")
    keyed_df = projected_df.withColumn("address", web_links.address_of(col("url")))
    allowed_df = keyed_df.join(
        tasks.run_job(pages_df.sparkSession, find_blocked_addresses),
        "address",
        "left_anti",
    )
    return rows.restore_columns(allowed_df, pages_df)
