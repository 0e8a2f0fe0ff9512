"""URL filters: prefix rules first, then trust and distrust along links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderproof.llm.common import ascii_lower, hot_keys, split_join, stored

#: (prefix, verdict): a host with its subdomains, then the start of a path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
DAMPING = 0.85
TURNS = 12
#: Turns between two written states; bounds what a lost executor costs.
STORE_EVERY = 4
#: A host is blocked if more than this part of its score is distrust.
THRESHOLD = 0.5
#: Characters that a host name with its port has at most; longer ones name no host.
LONGEST_HOST = 259
#: Parents that say nothing about a host, as anyone can have a name under them:
#: top-level domains and those like co.uk. Parts of IP addresses are no parents.
SHARED_PARENT = (
    r"^([^.]*|(ac|co|com|edu|go|gob|gov|gouv|mil|ne|net|or|org)\.[a-z]{2}|[\d.]+)\.?(:\d*)?$"
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path of a URL; both empty if it has no ``://``."""
    rest = F.when(
        F.coalesce(F.instr(url, "://"), F.lit(0)) > 0,
        F.substring(url, F.instr(url, "://") + 3, F.length(url)),
    ).otherwise("")
    return (
        ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits."""
    rule = verdict = None
    for prefix, says in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = prefix.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(
            path, F.lit(slash + start)
        )
        rule = F.when(fits, F.lit(prefix)).otherwise(F.lit(None) if rule is None else rule)
        verdict = F.when(fits, F.lit(says)).otherwise(F.lit(None) if verdict is None else verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between different hosts, with or without pages.

    Two kinds: hyperlinks in ``html`` that name a host, and the ties between a
    host and its parent domains, whose pages link to each other by convention.
    """
    links = F.regexp_extract_all(
        F.col("html"), F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1)
    )
    found = pages.select("host", F.explode_outer(F.array_distinct(links)).alias("target"))
    named = stored(
        found.select(
            F.col("host").alias("source"), F.coalesce(ascii_lower(F.col("target")), "host").alias("target")
        )
        .where(F.greatest(F.length("source"), F.length("target")) <= LONGEST_HOST)
        .distinct(),
        "named-hosts",
    )
    up = (
        named.select(F.explode(F.array("source", "target")).alias("host"))
        .distinct()
        .where(F.instr("host", ".") > 0)
        .selectExpr("host", "explode(sequence(2, size(split(host, '[.]')))) AS labels")
        .selectExpr(
            "substring_index(host, '.', -labels) AS source",
            "substring_index(host, '.', 1 - labels) AS target",
        )
        .where(~F.col("target").rlike(SHARED_PARENT))
    )
    return (
        named.union(up)
        .union(up.select("target", "source"))
        .where("source != target and source != '' and target != ''")
        .distinct()
    )


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust and distrust: columns host, bad, all.

    ``seeds`` has host, trust, distrust and neutral, in pages. Trust (+) runs
    along the links; distrust (-) runs against them, to the hosts that link to
    blocked ones. The neutral part runs with distrust, so that links to a host
    with a few blocked pages weigh less than links to a blocked one. ``all`` is
    what reaches a host, ``bad`` the distrust in it. The two signs are separate
    nodes of one graph, so one loop does both.
    """
    signed = lambda sign, column: F.concat(F.lit(sign), F.col(column))
    ways = edges.select(signed("+", "source").alias("node"), signed("+", "target").alias("to"))
    ways = ways.union(
        edges.select(signed("-", "target").alias("node"), signed("-", "source").alias("to"))
    )
    degrees = ways.groupBy("node").agg(F.count("*").alias("degree"))
    hot = stored(hot_keys(degrees, "node", "degree"), "hot-hosts")
    ways = stored(
        split_join(ways, degrees, "node", hot, "to").select(
            "node", "to", (F.lit(DAMPING) / F.col("degree")).alias("part")
        ),
        "links",
    )
    start = seeds.select(
        signed("+", "host").alias("node"), F.lit(0.0).alias("bad"), F.col("trust").alias("all")
    ).union(seeds.select(signed("-", "host"), "distrust", F.col("distrust") + F.col("neutral")))
    start = stored(start.where("all > 0"), "seeds")
    times = lambda factor: [(F.col(c) * factor).alias(c) for c in ("bad", "all")]
    fresh = start.select("node", *times(F.lit(1 - DAMPING)))
    scores = start
    for turn in range(1, TURNS + 1):
        passed = split_join(ways, scores, "node", hot, "to", "inner").select(
            F.col("to").alias("node"), *times(F.col("part"))
        )
        scores = (
            passed.union(fresh).groupBy("node").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
        )
        if turn % STORE_EVERY == 0:
            scores = stored(scores, "scores")
    return scores.groupBy(F.expr("substring(node, 2)").alias("host")).agg(
        F.sum("bad").alias("bad"), F.sum("all").alias("all")
    )


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url, html).

    The longest fitting rule decides. Other pages follow their host: allowed
    pages seed it with trust and blocked ones with distrust, the rest of its
    pages are neutral, and a host is blocked if distrust makes up more than
    THRESHOLD of what reaches it. A host without any page that a rule decides
    seeds nothing and is judged by its links alone. Hosts that nothing reaches
    are allowed, and so are pages without a host, or with a name that is longer
    than any host's. Columns: page_id, host, path,
    rule, verdict, host_distrust (0 to 1; null if nothing reaches the host).
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule")
    )
    hosts = stored(
        judged.groupBy("host").agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("by_rule") == "allow").alias("allowed"),
            F.count_if(F.col("by_rule") == "block").alias("blocked"),
        ),
        "hosts",
    )
    real = (F.col("host") != "") & (F.length("host") <= LONGEST_HOST)
    seeds = hosts.where(real & (F.col("allowed") + F.col("blocked") > 0)).select(
        "host",
        F.col("allowed").cast("double").alias("trust"),
        F.col("blocked").cast("double").alias("distrust"),
        (F.col("pages") - F.col("allowed") - F.col("blocked")).cast("double").alias("neutral"),
    )
    scores = propagate(host_edges(parsed), seeds).select(
        "host", (F.col("bad") / F.col("all")).alias("host_distrust")
    )
    by_host = F.when(F.col("host_distrust") > THRESHOLD, "block").otherwise("allow")
    return split_join(
        judged, scores, "host", hot_keys(hosts, "host", "pages"), "page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", by_host).alias("verdict"),
        "host_distrust",
    )
