"""Statistics, diagnostics and public exports for the jobs table."""

from pyspark.sql import DataFrame, SparkSession

from civicroles.operators import clusters, dedup, diagnostics, rules, similarity, stats
from civicroles.plans import publishing, sql
from civicroles.queries import AS_OF
from civicroles.sources.warehouse import DataLocation, Warehouse


def job_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report totals, postings closing soon, counts by source, employer type and state, and the last sync."""
    warehouse = Warehouse.of(spark, data)
    return stats.job_stats(warehouse.read("jobs"), warehouse.read("sync_log"), AS_OF)


def status_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report active counts by employer type, derived column coverage and whether the unknown-type target is met."""
    return stats.compute_status_counts(_read_jobs(spark, data))


def active_by_source(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count active postings per source as a sanity check after deduplication."""
    return stats.count_active_by_source(_read_jobs(spark, data))


def top_countries(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top 20 countries by active posting count to check for non-US postings."""
    return stats.get_top_countries(_read_jobs(spark, data))


def approx_distinct_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate distinct employer and opening counts, overall and by source, type, state and sector."""
    return stats.estimate_distinct_counts(_read_repartitioned_jobs(spark, data))


def salary_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute quantiles of maximum annual salary per sector and employer type."""
    return stats.compute_pay_quantiles(_read_jobs(spark, data))


def unknown_share(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each source's count and share of postings of unknown employer type."""
    return diagnostics.unknown_by_source(_read_jobs(spark, data))


def unknown_samples(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sample 20 unknown-type postings from each of the two large aggregators for manual review."""
    return diagnostics.sample_unknowns(_read_jobs(spark, data))


def top_unknown_employers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the 40 employers with the most unknown-type postings as candidates to block or reclassify."""
    return diagnostics.get_top_unknown_employers(_read_jobs(spark, data))


def unknown_employers_by_source(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the first 60 unknown-type employers from the large aggregators for review before the final pass."""
    return diagnostics.list_unknown_employers_by_source(_read_jobs(spark, data))


def frequent_unknown_phrases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find bigrams that occur in at least 1% of unknown-type postings as candidates for new rules."""
    return diagnostics.find_frequent_unknown_phrases(
        _read_repartitioned_jobs(spark, data)
    )


def rule_hits(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Dry-run the cleanup rules, counting how often each matches, is the first match and is the only match."""
    warehouse = Warehouse.of(spark, data)
    return rules.count_rule_hits(warehouse.read_spread("jobs"), warehouse.cleanup_rules)


def keyword_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report how often each employer-type term matches inside other words or conflicts with the stored type."""
    warehouse = Warehouse.of(spark, data)
    terms = [row for row in warehouse.keywords.rows if row.list_name == "org_type"]
    return diagnostics.audit_terms(warehouse.read_spread("jobs"), terms)


def blocklist_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count rejected incoming rows and still-active postings per blocklisted employer."""
    warehouse = Warehouse.of(spark, data)
    return diagnostics.build_blocklist_report(
        warehouse.read("jobs"), warehouse.read("incoming_jobs"), warehouse.blocklist
    )


def duplicate_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarise each duplicate group: its size, sources, spelling variants and the row that would be retained."""
    return dedup.summarize_duplicate_groups(_read_repartitioned_jobs(spark, data))


def source_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the share of each feed's openings that also appear in each other feed."""
    return dedup.measure_feed_overlap(_read_jobs(spark, data))


def duplicate_clusters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster postings into openings using connected components over shared title key, fingerprint or URL."""
    return clusters.cluster_openings(_read_repartitioned_jobs(spark, data))


def employer_aliases(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group employer name variants across feeds, with each group's canonical name and type."""
    return clusters.group_employers(_read_jobs(spark, data))


def near_duplicate_postings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pair each repost that the title key misses with an earlier posting that has a near-identical description."""
    return similarity.find_near_duplicates(_read_repartitioned_jobs(spark, data))


def public_export(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Export the documented columns of active postings, excluding private data."""
    return publishing.export(Warehouse.of(spark, data)).rows


def pii_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count, per text column, postings that expose any email address and those that expose a subscriber's."""
    return publishing.audit_privacy(Warehouse.of(spark, data))


def _read_jobs(spark: SparkSession, data: DataLocation) -> DataFrame:
    return Warehouse.of(spark, data).read("jobs")


def _read_repartitioned_jobs(spark: SparkSession, data: DataLocation) -> DataFrame:
    return Warehouse.of(spark, data).read_spread("jobs")


def label_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count, per source, postings active after cleanup that the current ingestion rules would label differently."""
    statement = """
        SELECT source, count(*) AS active_jobs,
            count_if(organization_type IS DISTINCT FROM infer_org_type(title, organization, description)) AS other_type,
            count_if(sector != infer_sector(title)) AS other_sector,
            count_if(is_entry_level != infer_entry_level(title, employment_type, pay_grade, salary_max)) AS other_level,
            count_if(NOT is_public_sector(title, organization, description)) AS without_public_sign
        FROM cleaned_jobs() WHERE is_active GROUP BY source"""
    return sql.run(Warehouse.of(spark, data), statement, AS_OF)
