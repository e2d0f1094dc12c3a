"""Traffic reports: requests per host, bandwidth per resource, clock hours and their rankings.

Every aggregation is a ``groupBy`` with partial (map-side) aggregation, so a host that sends a
large share of all requests adds one partial row per task, not a hot shuffle partition.
Rankings take the top k with ``TakeOrderedAndProject`` (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.logline import SPLIT_PREFIXES
from accesslens.functions.timefmt import day_of_seconds, time_label
from accesslens.operators.parse import filter_methods
from accesslens.operators.ranking import top_k, top_k_per_group

HOUR = 3600


def total_of(column: str) -> Column:
    """The exact sum of a bigint column; one that no bigint holds is given as the nearest that there is."""
    limit = (1 << 63) - 1
    total = F.sum(F.col(column).cast("decimal(19,0)"))
    return F.greatest(F.least(total, F.lit(limit)), F.lit(-limit - 1)).cast("bigint")


def requests_per_host(events: DataFrame) -> DataFrame:
    """``(host, requests)``: events per host, every method and status, host as exact text."""
    return events.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def bytes_per_resource(events: DataFrame, methods: tuple[str, ...] | None = SPLIT_PREFIXES) -> DataFrame:
    """``(resource, total_bytes)``: exact byte totals per resource over events whose method is
    one of ``methods`` (all events if ``None``). Zero totals are kept."""
    kept = filter_methods(events, methods) if methods else events
    return kept.groupBy("resource").agg(total_of("bytes").alias("total_bytes"))


def hour_start(sec_col: str = "sec", width_s: int = HOUR):
    return (F.col(sec_col) - F.pmod(F.col(sec_col), F.lit(width_s))).alias("start_sec")


def requests_per_hour(events: DataFrame, width_s: int = HOUR, offset: str = "-0400") -> DataFrame:
    """``(start_sec, label, requests)`` per tumbling clock hour (date and hour); empty hours
    are absent."""
    counted = events.groupBy(hour_start("sec", width_s)).agg(F.count(F.lit(1)).alias("requests"))
    return counted.select("start_sec", time_label(F.col("start_sec"), offset).alias("label"), "requests")


def requests_per_host_per_hour(events: DataFrame, width_s: int = HOUR) -> DataFrame:
    """``(host, start_sec, requests)``: the host by clock-hour activity matrix."""
    return events.groupBy("host", hour_start("sec", width_s)).agg(F.count(F.lit(1)).alias("requests"))


def top_hosts(events: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, host, requests)``: the k most active hosts, ties by host ascending."""
    ranked = top_k(requests_per_host(events), k, [F.desc("requests"), F.asc("host")])
    return ranked.select("rank", "host", "requests")


def top_resources(events: DataFrame, k: int = 10, methods: tuple[str, ...] | None = SPLIT_PREFIXES) -> DataFrame:
    """``(rank, resource, total_bytes)``: the k resources using the most bytes."""
    ranked = top_k(bytes_per_resource(events, methods), k, [F.desc("total_bytes"), F.asc("resource")])
    return ranked.select("rank", "resource", "total_bytes")


def busiest_clock_hours(events: DataFrame, k: int = 10, width_s: int = HOUR, offset: str = "-0400") -> DataFrame:
    """``(rank, start_sec, label, requests)``: the k busiest clock hours, earliest first on ties."""
    ranked = top_k(requests_per_hour(events, width_s, offset), k, [F.desc("requests"), F.asc("start_sec")])
    return ranked.select("rank", "start_sec", "label", "requests")


def top_hosts_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, host, requests)``: the k most active hosts of every calendar day."""
    daily = events.groupBy(day_of_seconds(F.col("sec")).alias("day"), "host").agg(
        F.count(F.lit(1)).alias("requests")
    )
    ranked = top_k_per_group(daily, ["day"], k, [F.desc("requests"), F.asc("host")])
    return ranked.select("day", "rank", "host", "requests")


def top_resources_per_day(events: DataFrame, k: int = 10, methods: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """``(day, rank, resource, total_bytes)``: the k resources using the most bytes each day."""
    daily = (
        filter_methods(events, methods)
        .groupBy(day_of_seconds(F.col("sec")).alias("day"), "resource")
        .agg(total_of("bytes").alias("total_bytes"))
    )
    ranked = top_k_per_group(daily, ["day"], k, [F.desc("total_bytes"), F.asc("resource")])
    return ranked.select("day", "rank", "resource", "total_bytes")


def requests_by_hour_of_day(events: DataFrame) -> DataFrame:
    """``(hour, requests, days)``: events per hour of the day over all dates, and the number of
    dates with an event in that hour. Two partial aggregations, at most 24 output rows."""
    per_day_hour = events.groupBy(
        (F.pmod(F.col("sec"), F.lit(86400)) / HOUR).cast("int").alias("hour"),
        F.floor(F.col("sec") / 86400).alias("_day"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_day_hour.groupBy("hour").agg(
        F.sum("_n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("days")
    )


def top_resources_by_requests(events: DataFrame, k: int = 10, methods: tuple[str, ...] = SPLIT_PREFIXES) -> DataFrame:
    """``(rank, resource, requests, total_bytes)``: the k most requested resources."""
    per_resource = (
        filter_methods(events, methods)
        .groupBy("resource")
        .agg(F.count(F.lit(1)).alias("requests"), total_of("bytes").alias("total_bytes"))
    )
    ranked = top_k(per_resource, k, [F.desc("requests"), F.asc("resource")])
    return ranked.select("rank", "resource", "requests", "total_bytes")


def requests_per_server_per_hour(events: DataFrame, files: DataFrame, width_s: int = HOUR) -> DataFrame:
    """``(server, start_sec, requests)``: load per web server and clock hour.

    Events are first counted per (file, hour), so the join with the manifest sees one row per
    file and hour, never one per event. Files missing from the manifest count under a null
    server.
    """
    per_file = events.groupBy("file_name", hour_start("sec", width_s)).agg(F.count(F.lit(1)).alias("_n"))
    servers = files.groupBy("file_name").agg(F.first("server").alias("server"))
    return (
        per_file.join(servers, "file_name", "left")
        .groupBy("server", "start_sec")
        .agg(F.sum("_n").cast("bigint").alias("requests"))
    )


def resource_bandwidth_rate(
    events: DataFrame, k: int = 10, methods: tuple[str, ...] = SPLIT_PREFIXES, min_active_s: int = 86400
) -> DataFrame:
    """Rank resources by bandwidth rate: mean reply size times access frequency.

    Frequency is requests per hour over the resource's own active period (first to last
    request, but at least ``min_active_s``, a day by default, so one large reply does not read
    as a sustained rate). A resource fetched heavily during a short burst ranks above one with
    the same total spread over the whole log. Columns: ``rank, resource, requests,
    total_bytes, mean_bytes, active_hours, requests_per_hour, bytes_per_hour``.
    """
    per_resource = (
        filter_methods(events, methods)
        .groupBy("resource")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            total_of("bytes").alias("total_bytes"),
            F.min("sec").alias("_first"),
            F.max("sec").alias("_last"),
        )
        .withColumn("active_hours", F.greatest(F.col("_last") - F.col("_first") + 1, F.lit(min_active_s)) / HOUR)
        .withColumn("mean_bytes", F.col("total_bytes") / F.col("requests"))
        .withColumn("requests_per_hour", F.col("requests") / F.col("active_hours"))
        .withColumn("bytes_per_hour", F.col("mean_bytes") * F.col("requests_per_hour"))
    )
    ranked = top_k(per_resource, k, [F.desc("bytes_per_hour"), F.asc("resource")])
    return ranked.select(
        "rank", "resource", "requests", "total_bytes", "mean_bytes", "active_hours", "requests_per_hour", "bytes_per_hour"
    )


def status_mix_per_hour(events: DataFrame, width_s: int = HOUR) -> DataFrame:
    """``(start_sec, status_class, requests)``: requests per clock hour and reply class
    (``2xx``, ``3xx``, ``4xx``, ``5xx``; anything else as ``other``), to spot error bursts."""
    status = F.col("status")
    klass = (
        F.when((status >= 200) & (status < 600), F.concat((status / 100).cast("int").cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )
    return events.groupBy(hour_start("sec", width_s), klass.alias("status_class")).agg(F.count(F.lit(1)).alias("requests"))


def top_not_found_resources(events: DataFrame, k: int = 10, status: int = 404) -> DataFrame:
    """``(rank, resource, requests)``: the resources most often answered 404, the broken links
    and probes, over every method. The resource is the second part of the request text, so that
    probes by ``HEAD`` and unknown methods count for what they asked for."""
    asked = F.coalesce(F.get(F.split("request", " "), F.lit(1)), F.lit("")).alias("resource")
    missing = events.where(F.col("status") == status).groupBy(asked).agg(F.count(F.lit(1)).alias("requests"))
    return top_k(missing, k, [F.desc("requests"), F.asc("resource")]).select("rank", "resource", "requests")


def top_hosts_by_bytes(events: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, host, total_bytes, requests)``: the hosts that were sent the most bytes."""
    per_host = events.groupBy("host").agg(total_of("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("requests"))
    return top_k(per_host, k, [F.desc("total_bytes"), F.asc("host")]).select("rank", "host", "total_bytes", "requests")


def bytes_per_hour(events: DataFrame, width_s: int = HOUR, offset: str = "-0400") -> DataFrame:
    """``(start_sec, label, requests, total_bytes)``: traffic and bandwidth per clock hour, every
    method and status, for capacity planning."""
    per_hour = events.groupBy(hour_start("sec", width_s)).agg(
        F.count(F.lit(1)).alias("requests"), total_of("bytes").alias("total_bytes")
    )
    return per_hour.select("start_sec", time_label(F.col("start_sec"), offset).alias("label"), "requests", "total_bytes")


def unique_hosts_per_day(events: DataFrame) -> DataFrame:
    """``(day, hosts, requests)``: distinct hosts (exact text) and requests per calendar day.
    Hosts are first reduced to one row per (day, host), so the distinct count is a plain count."""
    per_day_host = events.groupBy(day_of_seconds(F.col("sec")).alias("day"), "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_day_host.groupBy("day").agg(F.count(F.lit(1)).alias("hosts"), F.sum("_n").cast("bigint").alias("requests"))


ADDRESS = r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def traffic_per_network(events: DataFrame) -> DataFrame:
    """``(kind, network, hosts, requests, total_bytes, failures)`` for every domain and address range.

    An address such as 10.2.3.4 counts in the ranges 10, 10.2 and 10.2.3; a name counts in all domains above it,
    whose letters A-Z are made lower case. Events are first added up by host, so that only hosts are multiplied.
    """
    per_host = events.groupBy("host").agg(
        F.count("*").alias("requests"), F.sum(F.col("bytes").cast("decimal(19,0)")).alias("total_bytes"), F.count_if(F.col("status") == 401).alias("failures")
    )
    is_address = F.col("host").rlike(ADDRESS)
    parts = F.split(F.translate("host", UPPER, UPPER.lower()), r"\.")
    ranges = F.transform(F.array(*map(F.lit, (1, 2, 3))), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    dots = F.when(F.size(parts) > 1, F.sequence(F.lit(2), F.size(parts))).otherwise(F.array().cast("array<int>"))
    domains = F.filter(F.transform(dots, lambda n: F.array_join(F.slice(parts, n, F.size(parts)), ".")), lambda name: name != "")
    kind = F.when(is_address, "address").otherwise("domain")
    each = per_host.select(kind.alias("kind"), F.explode(F.when(is_address, ranges).otherwise(domains)).alias("network"), "requests", "total_bytes", "failures")
    return each.groupBy("kind", "network").agg(
        F.count("*").alias("hosts"), F.sum("requests").alias("requests"), F.sum("total_bytes").cast("decimal(38,0)").alias("total_bytes"), F.sum("failures").alias("failures")
    )
