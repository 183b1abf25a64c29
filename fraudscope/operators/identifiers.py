"""Shared-identifier audits: which accounts share an email, phone, device, IP
address or billing address with another account, and how accounts link up.

Every audit starts from the long table ``(identifier, account_id, value)``,
five rows per record, and groups by ``(identifier, value)``.  Group sizes are
joined back rather than computed with a window, because a window would put a
hot value (say, a shared office address held by a large share of accounts)
whole into one task, while the aggregate reduces it map-side and adaptive
execution splits the skewed side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import ratio_or_null
from fraudscope.functions.columns import trim_space
from fraudscope.schema import IDENTIFIERS, LABEL
from fraudscope.session import ensure_checkpoint_dir


def identifier_values(records: DataFrame, keep_label: bool = False) -> DataFrame:
    """Long form: one row per (record, identifier) with the raw value, NULLs kept."""
    cols = ["account_id"] + [
        F.col(f"customer.{field}").alias(name) for name, field in IDENTIFIERS.items()
    ]
    ids = ["account_id"]
    if keep_label:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
        ids.append(LABEL)
    wide = records.select(*cols)
    return wide.unpivot(ids, list(IDENTIFIERS), "identifier", "value")


def value_groups(long: DataFrame) -> DataFrame:
    """(identifier, value, group_size, min_account_id); NULL values form one group."""
    return long.groupBy("identifier", "value").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("account_id").alias("min_account_id")
    )


def duplicate_accounts(records: DataFrame) -> DataFrame:
    """Every (identifier, account) whose value is held by at least one other record.

    Here NULL matches NULL: all accounts lacking an identifier are reported
    together when there are two or more of them.
    """
    long = identifier_values(records)
    shared = value_groups(long).where(F.col("group_size") >= 2).select(
        F.col("identifier").alias("_identifier"), F.col("value").alias("_value"), "group_size"
    )
    return long.join(
        shared,
        (F.col("identifier") == F.col("_identifier")) & F.col("value").eqNullSafe(F.col("_value")),
        "inner",
    ).select("identifier", "account_id", "value", "group_size")


def shared_identifier_summary(records: DataFrame) -> DataFrame:
    """Per identifier: holders, distinct values, shared values and the largest group.

    NULL values are left out.  Every identifier gets a row, zeros if it has no value.
    """
    groups = (
        value_groups(identifier_values(records).where(F.col("value").isNotNull()))
        .groupBy("identifier")
        .agg(
            F.sum("group_size").alias("n_accounts"),
            F.count(F.lit(1)).alias("n_values"),
            F.count_if(F.col("group_size") >= 2).alias("n_shared_values"),
            F.sum(F.when(F.col("group_size") >= 2, F.col("group_size"))).alias("n_sharing_accounts"),
            F.max("group_size").alias("max_group_size"),
        )
    )
    names = records.sparkSession.createDataFrame([(n,) for n in IDENTIFIERS], "identifier string")
    return names.join(groups, "identifier", "left").select(
        "identifier",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in [
                "n_accounts",
                "n_values",
                "n_shared_values",
                "n_sharing_accounts",
                "max_group_size",
            ]
        ],
    )


def top_shared_identifiers(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most widely shared non-NULL values of each identifier.

    Ranked by holders descending, then value in binary order.  The
    ``row_number() <= k`` filter lets Spark keep only ``k`` rows per
    identifier in each partition before the final shuffle.
    """
    shared = (
        value_groups(identifier_values(records).where(F.col("value").isNotNull()))
        .where(F.col("group_size") >= 2)
        .select("identifier", "value", F.col("group_size").alias("n_accounts"))
    )
    w = Window.partitionBy("identifier").orderBy(F.desc("n_accounts"), F.asc("value"))
    return (
        shared.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("identifier", F.col("rank").cast("int"), "value", "n_accounts")
    )


def fraud_rate_by_sharing(records: DataFrame) -> DataFrame:
    """Fraud rate of labelled accounts that share each identifier, against those that don't.

    Sharing is judged over the whole table, labelled or not; a NULL value is
    never shared.
    """
    long = identifier_values(records, keep_label=True)
    groups = (
        value_groups(long.where(F.col("value").isNotNull()))
        .where(F.col("group_size") >= 2)
        .select("identifier", "value", F.lit(1).alias("shared"))
    )
    labelled = long.where(F.col(LABEL).isNotNull())
    flagged = labelled.join(groups, ["identifier", "value"], "left").withColumn(
        "shared", F.coalesce(F.col("shared"), F.lit(0))
    )
    return (
        flagged.groupBy("identifier", "shared")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.sum(LABEL).cast("bigint").alias("n_fraudulent"),
        )
        .select(
            "identifier",
            F.col("shared").cast("int"),
            "n_accounts",
            "n_fraudulent",
            ratio_or_null("n_fraudulent", "n_accounts").alias("fraud_rate"),
        )
    )


def approx_distinct_identifiers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per identifier.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside 5% of the exact count.
    """
    est = (
        identifier_values(records)
        .where(F.col("value").isNotNull())
        .groupBy("identifier")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    )
    names = records.sparkSession.createDataFrame([(n,) for n in IDENTIFIERS], "identifier string")
    return names.join(est, "identifier", "left").select(
        "identifier", F.coalesce(F.col("approx_distinct"), F.lit(0.0)).alias("approx_distinct")
    )


def _star_edges(records: DataFrame) -> DataFrame:
    """Links each account to the smallest account holding the same value.

    One edge per (account, identifier) rather than all pairs in a group, so the
    edge count stays at most five per record however large a group is.
    """
    long = identifier_values(records).where(F.col("value").isNotNull())
    mins = value_groups(long).where(F.col("group_size") >= 2).select(
        "identifier", "value", "min_account_id"
    )
    return (
        long.join(mins, ["identifier", "value"])
        .where(F.col("account_id") != F.col("min_account_id"))
        .select(F.col("account_id").alias("u"), F.col("min_account_id").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    return (
        linked.where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(linked.select("u", F.col("m").alias("v")))
        .distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge, component = smallest node id.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edge set stops changing; this takes O(log^2 n) rounds.  Each round is
    checkpointed to the shared checkpoint folder so lineage stays short and a
    lost executor only costs the current round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select("u", "v").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        # Edges are distinct, so their number and the XOR of their hashes tell sets apart.
        after = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after[0] == 0 or after == before:
            break
        before = after
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At the fixed point every edge points a node at its component's smallest node.
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def account_link_components(records: DataFrame) -> DataFrame:
    """Clusters of accounts linked directly or transitively by any shared identifier.

    component_id is the smallest account_id of the cluster; an account sharing
    nothing is a cluster of one.
    """
    comps = connected_components(_star_edges(records))
    labelled = (
        records.select("account_id")
        .join(comps, F.col("account_id") == F.col("node"), "left")
        .select("account_id", F.coalesce(F.col("component"), F.col("account_id")).alias("component_id"))
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("account_id", "component_id", "component_size")


def account_cluster_fraud_rates(records: DataFrame) -> DataFrame:
    """Fraud rate of every cluster of two or more linked accounts, most suspicious first in review_rank.

    Clusters equal in rate and number of fraudulent accounts share a rank.
    """
    clusters = account_link_components(records).where(F.col("component_size") > 1).select("account_id", "component_id")
    rates = (
        clusters.join(records.select("account_id", F.col(LABEL).cast("int").alias(LABEL)), "account_id")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("n_accounts"), F.count(LABEL).alias("n_labelled"), F.coalesce(F.sum(LABEL), F.lit(0)).alias("n_fraudulent"))
        .withColumn("fraud_rate", F.when(F.col("n_labelled") > 0, F.col("n_fraudulent") / F.col("n_labelled")))
    )
    # Few different pairs occur, however many clusters there are, so one task can order them.
    before = Window.orderBy(F.desc("fraud_rate"), F.desc("n_fraudulent"))
    places = rates.where(F.col("n_labelled") > 0).groupBy("fraud_rate", "n_fraudulent").agg(F.count(F.lit(1)).alias("alike"))
    places = places.select("fraud_rate", "n_fraudulent", (F.sum("alike").over(before) - F.col("alike") + 1).alias("review_rank"))
    return rates.join(places, ["fraud_rate", "n_fraudulent"], "left").select(
        "component_id", "n_accounts", "n_labelled", "n_fraudulent", "fraud_rate", "review_rank"
    )


def known_fraud_links(batch: DataFrame, records: DataFrame) -> DataFrame:
    """Identifiers of a scoring batch that a fraudulent labelled record holds too, with counts of the labelled holders."""
    holders = identifier_values(records, keep_label=True).where(F.col("value").isNotNull() & F.col(LABEL).isNotNull())
    counted = holders.groupBy("identifier", "value").agg(F.count(F.lit(1)).alias("n_labelled"), F.sum(LABEL).alias("n_fraudulent"))
    return (
        identifier_values(batch)
        .join(counted.where(F.col("n_fraudulent") > 0), ["identifier", "value"])
        .select("account_id", "identifier", "value", "n_labelled", "n_fraudulent")
    )


def email_normalisation_audit(records: DataFrame, batch: DataFrame, past_verdicts: DataFrame) -> DataFrame:
    """Stored emails that equal another one but for case or surrounding white space, with where they occur."""
    uses = [
        records.select(F.col("customer.customerEmail").alias("customerEmail"), F.lit("n_accounts").alias("at")),
        batch.select("customer.customerEmail", F.lit("n_scoring").alias("at")),
        past_verdicts.distinct().select("customerEmail", F.lit("n_verdicts").alias("at")),
    ]
    emails = (
        uses[0].unionByName(uses[1]).unionByName(uses[2])
        .where(F.col("customerEmail").isNotNull())
        .groupBy("customerEmail")
        .agg(*(F.count_if(F.col("at") == name).alias(name) for name in ("n_accounts", "n_scoring", "n_verdicts")))
        .withColumn("normalised_email", F.lower(trim_space("customerEmail")))
    )
    variants = emails.groupBy("normalised_email").count().where(F.col("count") > 1).drop("count")
    return emails.join(variants, "normalised_email").select("normalised_email", "customerEmail", "n_accounts", "n_scoring", "n_verdicts")


# Reference SQL (DuckDB).  The identifier long form as a shared prefix.
_IDENTIFIER_LONG_SQL = """
WITH long AS (
  SELECT 'email' AS identifier, account_id, customer.customerEmail AS value, fraudulent FROM account_records
  UNION ALL SELECT 'phone', account_id, customer.customerPhone, fraudulent FROM account_records
  UNION ALL SELECT 'device', account_id, customer.customerDevice, fraudulent FROM account_records
  UNION ALL SELECT 'ip_address', account_id, customer.customerIPAddress, fraudulent FROM account_records
  UNION ALL SELECT 'billing_address', account_id, customer.customerBillingAddress, fraudulent
            FROM account_records),
groups AS (SELECT identifier, value, count(*) AS group_size FROM long GROUP BY identifier, value)
"""

DUPLICATE_ACCOUNTS_SQL = _IDENTIFIER_LONG_SQL + """
SELECT l.identifier, l.account_id, l.value, g.group_size
FROM long l JOIN groups g ON l.identifier = g.identifier AND l.value IS NOT DISTINCT FROM g.value
WHERE g.group_size >= 2
"""

SHARED_IDENTIFIER_SUMMARY_SQL = _IDENTIFIER_LONG_SQL + """
, names AS (SELECT unnest(['email', 'phone', 'device', 'ip_address', 'billing_address']) AS identifier)
SELECT n.identifier,
       coalesce(sum(g.group_size), 0)::BIGINT AS n_accounts,
       count(g.value)::BIGINT AS n_values,
       count(g.value) FILTER (WHERE g.group_size >= 2)::BIGINT AS n_shared_values,
       coalesce(sum(g.group_size) FILTER (WHERE g.group_size >= 2), 0)::BIGINT AS n_sharing_accounts,
       coalesce(max(g.group_size), 0)::BIGINT AS max_group_size
FROM names n LEFT JOIN (SELECT * FROM groups WHERE value IS NOT NULL) g USING (identifier)
GROUP BY n.identifier
"""

TOP_SHARED_IDENTIFIERS_SQL = _IDENTIFIER_LONG_SQL + """
SELECT identifier, rank::INT AS rank, value, n_accounts FROM (
  SELECT identifier, value, group_size AS n_accounts,
         row_number() OVER (PARTITION BY identifier ORDER BY group_size DESC, value ASC) AS rank
  FROM groups WHERE value IS NOT NULL AND group_size >= 2)
WHERE rank <= 10
"""

FRAUD_RATE_BY_SHARING_SQL = _IDENTIFIER_LONG_SQL + """
SELECT l.identifier,
       (CASE WHEN l.value IS NOT NULL AND g.group_size >= 2 THEN 1 ELSE 0 END)::INT AS shared,
       count(*) AS n_accounts,
       sum(l.fraudulent::INT)::BIGINT AS n_fraudulent,
       sum(l.fraudulent::INT) / count(*) AS fraud_rate
FROM long l LEFT JOIN groups g ON l.identifier = g.identifier AND l.value = g.value
WHERE l.fraudulent IS NOT NULL
GROUP BY 1, 2
"""

KNOWN_FRAUD_LINKS_SQL = _IDENTIFIER_LONG_SQL + """
, known AS (SELECT identifier, value, count(fraudulent) AS n_labelled, sum(fraudulent::INT)::BIGINT AS n_fraudulent
            FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
asked AS (
  SELECT account_id, unnest(['email', 'phone', 'device', 'ip_address', 'billing_address']) AS identifier,
         unnest([customer.customerEmail, customer.customerPhone, customer.customerDevice,
                 customer.customerIPAddress, customer.customerBillingAddress]) AS value
  FROM scoring_records)
SELECT account_id, identifier, value, n_labelled, n_fraudulent
FROM asked JOIN known USING (identifier, value) WHERE n_fraudulent > 0
"""

EMAIL_NORMALISATION_AUDIT_SQL = """
WITH uses AS (
  SELECT customer.customerEmail AS e, 1 AS a, 0 AS s, 0 AS v FROM account_records
  UNION ALL SELECT customer.customerEmail, 0, 1, 0 FROM scoring_records
  UNION ALL SELECT customerEmail, 0, 0, 1 FROM (SELECT DISTINCT * FROM prior_verdicts)),
emails AS (SELECT lower(regexp_replace(e, '^\\s+|\\s+$', '', 'g')) AS n, e, sum(a)::BIGINT AS a, sum(s)::BIGINT AS s, sum(v)::BIGINT AS v
           FROM uses WHERE e IS NOT NULL GROUP BY e)
SELECT n, e, a, s, v FROM emails QUALIFY count(*) OVER (PARTITION BY n) > 1
"""
