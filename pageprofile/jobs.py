"""Runnable jobs over a folder of crawl tables.

Each job takes a ``SparkSession`` and the folder holding the crawl's Parquet
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
write files put them in a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.operators import audits, bucketed_store, cleaning, fetch_log, history, links, page_types, pages, profiles, store
from pageprofile.operators import kmeans as km
from pageprofile.plans import clustering as cl
from pageprofile.plans import experiments, ingest
from pageprofile.schemas import FEATURE_COLUMNS
from pageprofile.session import new_work_dir
from pageprofile.sources import exports, manifests
from pageprofile.sources import feature_lines as fl
from pageprofile.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- fetch log --------------------------------------------------------------------


def dedupe_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch attempt, with the number of extra delivered copies."""
    return fetch_log.dedupe_fetch_log(_t(spark, tables_dir, "fetch_attempts"))


def extraction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: attempts, successes, failures, timeouts, empty fields and their rates."""
    return fetch_log.extraction_stats(_t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "crawl_runs"))


def throughput_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: total fetch seconds, seconds per page and pages per minute."""
    return fetch_log.throughput_stats(_t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "crawl_runs"))


def compare_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every experiment arm against the experiment's baseline arm."""
    return fetch_log.compare_variants(_t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "crawl_runs"))


def experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arm: counters, rates, timing and comparison; nested JSON documents are written too."""
    report = experiments.experiment_report(
        _t(spark, tables_dir, "fetch_attempts"),
        _t(spark, tables_dir, "crawl_runs"),
        new_work_dir(spark, "experiment-report"),
    )
    return report.rows


def write_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested JSON report per experiment keyed by arm, plus a summary document."""
    return experiments.write_metrics_report(
        _t(spark, tables_dir, "fetch_attempts"),
        _t(spark, tables_dir, "crawl_runs"),
        new_work_dir(spark, "metrics-report"),
    )


def url_fetch_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most often fetched URLs with attempts and failures."""
    return fetch_log.url_fetch_topk(_t(spark, tables_dir, "fetch_attempts"))


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and day: fetch log rows written more than an hour after the attempt started."""
    return fetch_log.late_log_rows(_t(spark, tables_dir, "fetch_attempts"))


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: estimated distinct URLs fetched (within a few percent) and exact attempts."""
    return fetch_log.approx_distinct_urls(_t(spark, tables_dir, "fetch_attempts"))


def approx_elapsed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: approximate median and 95th percentile of fetch seconds."""
    return fetch_log.approx_elapsed_percentiles(_t(spark, tables_dir, "fetch_attempts"))


# -- exported feature lines -----------------------------------------------------


def read_features_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feature records from the valid exported JSON lines; invalid lines are counted per batch."""
    lines = _t(spark, tables_dir, "feature_lines")
    out = new_work_dir(spark, "read-lines")
    fl.count_invalid_lines(lines).write.mode("errorifexists").parquet(f"{out}/invalid_counts")
    return fl.read_features_jsonl(lines)


def validate_feature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing validation with the first failed check; quarantine and valid lines are written."""
    lines = _t(spark, tables_dir, "feature_lines")
    out = new_work_dir(spark, "validated-lines")
    checked = fl.with_rejection_reason(lines).withColumn("quarantined", F.col("reason").isNotNull())
    checked.write.partitionBy("quarantined").mode("errorifexists").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).filter("quarantined").select("batch_id", "line_no", "reason")


def cast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six counts of every valid record as doubles, with how many values were malformed."""
    return fl.cast_features(_t(spark, tables_dir, "feature_lines"))


def fill_null_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast counts with gaps replaced by 0.0 (NaN kept)."""
    casts = fl.cast_features(_t(spark, tables_dir, "feature_lines")).drop("malformed")
    return cleaning.fill_null_features(casts)


def filter_short_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled records whose page is longer than 100 characters."""
    casts = fl.cast_features(_t(spark, tables_dir, "feature_lines")).drop("malformed")
    return cleaning.filter_short_pages(cleaning.fill_null_features(casts))


def _load_all_batches(spark, tables_dir, work: str | None = None) -> store.LoadResult:
    return store.load_feature_batches(
        _t(spark, tables_dir, "feature_lines"),
        _t(spark, tables_dir, "feature_store"),
        work or new_work_dir(spark, "feature-load"),
    )


def incremental_feature_load(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The keyed store after applying every exported batch in (batch_id, line_no) order.

    With the ``work`` folder of an earlier start, batches that it applied are skipped.
    """
    return _load_all_batches(spark, tables_dir, work).snapshot


def merge_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: records saved as new keys, records updating keys, and lines in error."""
    return _load_all_batches(spark, tables_dir).outcomes


def page_history(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every version of every page's record, with the batches between which it held.

    With the ``work`` folder of an earlier start, its history is extended by the batches that are new.
    """
    lines, work = _t(spark, tables_dir, "feature_lines"), work or new_work_dir(spark, "page-history")
    return history.extend_history(lines, _store(spark, tables_dir), work).history


# -- feature store analysis -----------------------------------------------------------


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "feature_store")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_features(_store(spark, tables_dir))


def clean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table: six features as doubles, gaps as zero, short pages dropped."""
    return _clean(spark, tables_dir)


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every cleaned feature."""
    return cleaning.describe_features(_clean(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six cleaned features of each row as one array in slot order."""
    return km.assemble_features(_clean(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z-scored feature vector of each cleaned row."""
    return km.standardize_features(_clean(spark, tables_dir))


def feature_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation per feature slot, as used for scaling."""
    return cleaning.feature_scaler_stats(_clean(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each cleaned feature."""
    return cleaning.approx_feature_quantiles(_clean(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the raw URL store, the feature store, and the cleaned analysis table."""
    raw = _t(spark, tables_dir, "url_manifests").agg(F.count(F.lit(1)).alias("row_count"))
    feats = _store(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))
    clean = _clean(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))
    return (
        raw.select(F.lit("raw_urls").alias("name"), "row_count")
        .unionByName(feats.select(F.lit("features").alias("name"), "row_count"))
        .unionByName(clean.select(F.lit("cleaned").alias("name"), "row_count"))
    )


def _canonical(spark, tables_dir, k: int = cl.CANONICAL_K) -> km.KMeansResult:
    return cl.canonical_clustering(_store(spark, tables_dir), k)


def deterministic_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible k-means (k = 4) of the standardized features: url_hash and cluster."""
    return cl.assignments(_canonical(spark, tables_dir))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest final canonical centre and squared distance for every cleaned row."""
    return _canonical(spark, tables_dir).assigned.select("url_hash", "cluster", "sq_distance")


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final canonical centres in scaled space, one row per cluster and feature slot."""
    return cl.centres_frame(spark, _canonical(spark, tables_dir).centres)


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the canonical clustering."""
    ev = km.evaluate(_canonical(spark, tables_dir))
    return spark.createDataFrame([(ev.k, ev.silhouette)], "k INT, silhouette DOUBLE")


def wssse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared errors of the canonical clustering."""
    result = _canonical(spark, tables_dir)
    return result.assigned.agg(
        F.lit(result.k).cast("int").alias("k"), F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("wssse")
    )


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-empty cluster of the canonical clustering."""
    return _canonical(spark, tables_dir).assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def sweep_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette, error and sizes of the canonical clustering for k = 2..8."""
    return cl.sweep_k(_store(spark, tables_dir))


def best_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k of the sweep with the best silhouette, ties to the smaller k."""
    return cl.best_k(cl.sweep_k(_store(spark, tables_dir)))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unscaled features per cluster of the canonical clustering."""
    return profiles.cluster_profiles(_canonical(spark, tables_dir).assigned)


def cluster_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three example pages per cluster by URL order."""
    return profiles.cluster_exemplars(_canonical(spark, tables_dir).assigned)


def label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster's label from its mean length, references and infobox rows."""
    return profiles.label_clusters(profiles.cluster_profiles(_canonical(spark, tables_dir).assigned))


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: size, rounded means, example titles and label."""
    return profiles.cluster_report(_canonical(spark, tables_dir).assigned)


def page_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cleaned pages under each page-type label of the canonical clustering."""
    return profiles.page_type_shares(_canonical(spark, tables_dir).assigned)


def write_evaluation_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-k evaluation written as CSV and read back."""
    path = exports.write_evaluation_csv(cl.sweep_k(_store(spark, tables_dir)), new_work_dir(spark, "evaluation"))
    return exports.read_evaluation_csv(spark, path)


def write_profiles_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster profiles written as CSV and read back."""
    prof = profiles.cluster_profiles(_canonical(spark, tables_dir).assigned)
    path = exports.write_profiles_csv(prof, new_work_dir(spark, "profiles"))
    return exports.read_profiles_csv(spark, path)


def write_assignments_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clustered row with url, title, cluster and unscaled features, written as CSV and read back."""
    assigned = _canonical(spark, tables_dir).assigned
    path = exports.write_assignments_csv(assigned, new_work_dir(spark, "assignments"))
    return exports.read_assignments_csv(spark, path)


def compare_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical clustering with standardization off and on for k = 2..5."""
    return cl.compare_scaling(_store(spark, tables_dir))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded MLlib k-means (k = 2): centres and sizes; the fitted model is saved for reuse."""
    centres, model = cl.kmeans_fit(_store(spark, tables_dir))
    model.write().save(f"{new_work_dir(spark, 'kmeans-model')}/model")
    return centres


def sweep_k_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded MLlib k-means for k = 2..8 with silhouette, error and sizes."""
    return cl.sweep_k_fitted(_store(spark, tables_dir))


def clustering_run(spark: SparkSession, tables_dir: str, use_scaling: bool = True) -> DataFrame:
    """The whole analysis job: best seeded k-means by silhouette, labelled profiles, CSV outputs."""
    return cl.clustering_run(_clean(spark, tables_dir), new_work_dir(spark, "clustering-run"), use_scaling=use_scaling).profiles


def analyse_export(spark: SparkSession, tables_dir: str, use_scaling: bool = True) -> DataFrame:
    """The whole analysis job straight from exported record lines, each of which counts as a page."""
    clean = cleaning.clean_records(fl.read_features_jsonl(_t(spark, tables_dir, "feature_lines")))
    run = cl.clustering_run(clean.checkpoint(), new_work_dir(spark, "export-analysis"), use_scaling=use_scaling)
    score = F.lit(run.silhouette).cast("double").alias("silhouette")
    return run.profiles.select("cluster", "k", score, "size", *FEATURE_COLUMNS, "label")


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two coordinates per clustered page for plotting, along the principal components, and its cluster."""
    return page_types.cluster_map(_canonical(spark, tables_dir))


def cluster_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far k-means fits from different random starts agree, per k and two seeds."""
    return cl.cluster_stability(_store(spark, tables_dir))


def page_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages unlike the rest of their cluster, with the feature that sets each apart."""
    return page_types.page_outliers(_canonical(spark, tables_dir))


def page_type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How pages move between page types when the exported batches are loaded; the types' model is saved."""
    types = cl.canonical_page_types(_store(spark, tables_dir))
    types.save(spark, f"{new_work_dir(spark, 'page-types')}/model")
    after = cleaning.clean_features(_load_all_batches(spark, tables_dir).snapshot)
    return page_types.type_transitions(types.of(_clean(spark, tables_dir)), types.of(after))


# -- article pages ------------------------------------------------------------------


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.current_page_features(_t(spark, tables_dir, "article_pages"))


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fetch of every stored article URL and how often it was fetched."""
    return pages.latest_page_fetch(_t(spark, tables_dir, "article_pages"))


def scraped_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 local time of every article URL's current fetch."""
    return pages.scraped_at(_t(spark, tables_dir, "article_pages"))


def url_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known URL with its lower-case hex MD5 key."""
    return pages.url_hashes(_t(spark, tables_dir, "url_manifests"), _t(spark, tables_dir, "article_pages"))


def page_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """success, timeout or error for every manifest URL against its current page."""
    manifest = _t(spark, tables_dir, "url_manifests")
    return pages.page_status(manifest, pages.current_page_features(_t(spark, tables_dir, "article_pages"), manifest))


def stale_store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store records older than the latest stored fetch of their URL (candidates for re-extraction)."""
    return pages.stale_store_records(_store(spark, tables_dir), _t(spark, tables_dir, "article_pages"))


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest entry with the fetch_id of its URL's current page."""
    return pages.attach_pages(_t(spark, tables_dir, "url_manifests"), _t(spark, tables_dir, "article_pages"))


def manifest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest: entries, entries with a page, and would-be success, timeouts and errors."""
    manifest = _t(spark, tables_dir, "url_manifests")
    return pages.manifest_coverage(manifest, pages.current_page_features(_t(spark, tables_dir, "article_pages"), manifest))


def first_paragraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 500 characters of each current page's lead paragraph, and whether it was missing."""
    return _features(spark, tables_dir).select("url", "first_paragraph", "empty_field")


def page_length_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text length of each current page's content area."""
    return _features(spark, tables_dir).select("url", "page_length_chars")


def num_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """h2 and h3 headings in each current page's content area."""
    return _features(spark, tables_dir).select("url", "num_sections")


def num_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference list items of each current page, nested ones included."""
    return _features(spark, tables_dir).select("url", "num_references")


def infobox_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each current page has an infobox and the rows of its first one."""
    return _features(spark, tables_dir).select("url", "has_infobox", "num_infobox_rows")


def num_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible categories of each current page."""
    return _features(spark, tables_dir).select("url", "num_categories")


def num_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images inside each current page's content area."""
    return _features(spark, tables_dir).select("url", "num_images")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = _t(spark, tables_dir, "url_manifests")
    return pages.extract_page_features(manifest, _t(spark, tables_dir, "article_pages"))


def extract_page_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-field feature records of every manifest URL whose current page loads.

    Each page's HTML is read once: the parsed current pages are checkpointed,
    the per-URL status and empty-field flag (the run counters' input) are
    written beside the records, and the records come from the same checkpoint.
    """
    manifest = _t(spark, tables_dir, "url_manifests")
    urls = pages.manifest_urls(manifest)
    features = pages.current_page_features(_t(spark, tables_dir, "article_pages"), urls).checkpoint()
    out = new_work_dir(spark, "extraction")
    pages.fetch_outcomes(urls.select("url"), features).write.mode("errorifexists").parquet(f"{out}/outcomes")
    return pages.feature_records(urls, features)


def append_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with every extracted record appended (insert mode)."""
    return store.append_features(_store(spark, tables_dir), _records(spark, tables_dir))


def upsert_features(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The store after merging extracted records on url_hash, written as a new snapshot.

    With the ``work`` folder of an earlier load, only the buckets that hold one of the records are written anew.
    """
    return bucketed_store.load_records(_records(spark, tables_dir), work or new_work_dir(spark, "upsert"), ["url"], _store(spark, tables_dir))


def idempotency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store row counts after loading the same records twice, in insert and in upsert mode."""
    audit = ingest.idempotency_audit(
        _store(spark, tables_dir), _records(spark, tables_dir), new_work_dir(spark, "audit")
    )
    return audit.counts


def export_features_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store exported as JSON lines and read back."""
    path = new_work_dir(spark, "export")
    exports.export_features_jsonl(_store(spark, tables_dir), path)
    return exports.read_features_export(spark, path)


def cluster_new_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshly extracted pages assigned to the store's canonical clusters."""
    fresh = _records(spark, tables_dir)
    return cl.cluster_new_pages(_store(spark, tables_dir), fresh)


# -- audits ---------------------------------------------------------------------------


def feature_drift_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported batch, the mean of each feature beside the store's mean."""
    return audits.feature_drift_by_batch(_t(spark, tables_dir, "feature_lines"), _store(spark, tables_dir))


def manifest_retry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each later write of a request's manifest repeated or changed the one before it."""
    first, later = (_t(spark, tables_dir, name).select(*manifests.RAW_URL_COLUMNS) for name in ("url_manifests", "manifest_reruns"))
    return audits.manifest_retry_audit(first.unionByName(later))


def politeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the pauses between page loads that were shorter than promised."""
    return audits.politeness_audit(_t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "crawl_runs"))


def recrawl_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested URLs that still have no usable page, with the reason and their fetches so far."""
    return audits.recrawl_queue(_t(spark, tables_dir, "url_manifests"), page_status(spark, tables_dir), _t(spark, tables_dir, "fetch_attempts"))


def extraction_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What extracting the stored pages again would change in the feature store, value by value."""
    stored = _store(spark, tables_dir)
    return audits.extraction_diff(stored, pages.current_page_features(_t(spark, tables_dir, "article_pages"), stored))


def crawl_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per harvest request, how many pages are left after each stage from listing to analysis."""
    scan, walk = _walk(spark, tables_dir)
    listed = links.dedupe_links(walk, scan).checkpoint()
    features = pages.current_page_features(_t(spark, tables_dir, "article_pages"), listed)
    return audits.crawl_funnel(_t(spark, tables_dir, "harvest_requests"), listed, features, _store(spark, tables_dir), _clean(spark, tables_dir))


# -- manifests and listing pages ------------------------------------------------------


def read_url_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored manifest entries with identical retried writes removed."""
    return pages.read_url_manifest(_t(spark, tables_dir, "url_manifests"))


def write_url_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored manifest as one JSON array of {title, url}; one file per manifest is written."""
    docs = manifests.manifest_documents(pages.read_url_manifest(_t(spark, tables_dir, "url_manifests")))
    exports.write_json_documents(
        docs, new_work_dir(spark, "manifests"), ["request_id", "written_at"], "manifest_json"
    )
    return docs


def first_n_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first target_count entries of every stored manifest."""
    return pages.first_n_urls(_t(spark, tables_dir, "url_manifests"), _t(spark, tables_dir, "crawl_runs"))


def url_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and by which run each URL was first written to the raw URL store."""
    return pages.url_first_seen(_t(spark, tables_dir, "url_manifests"))


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.listing_scan(_t(spark, tables_dir, "listing_pages")).checkpoint()


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member links of every current listing page in document order."""
    return links.extract_links(_scan(spark, tables_dir))


def next_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'next page' target of every current listing page."""
    return links.next_page_links(_scan(spark, tables_dir))


def _walk(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, links.Walk]:
    scan = _scan(spark, tables_dir)
    return scan, links.walk_listings(_t(spark, tables_dir, "harvest_requests"), scan)


def follow_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages visited by every request's walk, with their member link counts."""
    return _walk(spark, tables_dir)[1].visits


def pagination_stop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: pages visited, the last one, and why the walk stopped."""
    _, walk = _walk(spark, tables_dir)
    reqs = _t(spark, tables_dir, "harvest_requests").select("request_id")
    return reqs.join(walk.stops, "request_id", "left").select(
        "request_id", F.coalesce("pages", F.lit(0)).cast("int").alias("pages"), "last_url", "stop_reason"
    )


def dedupe_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unique member URL of each request's walk in discovery order."""
    scan, walk = _walk(spark, tables_dir)
    return links.dedupe_links(walk, scan)


def harvest_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's manifest: its first target_count unique URLs; manifests are written and appended."""
    result = ingest.harvest(
        _t(spark, tables_dir, "harvest_requests"),
        _t(spark, tables_dir, "listing_pages"),
        _t(spark, tables_dir, "url_manifests"),
        new_work_dir(spark, "harvest"),
        written_at=ingest.DEFAULT_WRITTEN_AT,
    )
    return result.manifests


def append_raw_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw URL store after appending every request's harvested manifest rows."""
    result = ingest.harvest(
        _t(spark, tables_dir, "harvest_requests"),
        _t(spark, tables_dir, "listing_pages"),
        _t(spark, tables_dir, "url_manifests"),
        new_work_dir(spark, "raw-urls"),
        written_at=ingest.DEFAULT_WRITTEN_AT,
    )
    return result.raw_store


def _ingest(spark: SparkSession, tables_dir: str, runs: DataFrame, work: str | None, **options) -> ingest.Backfill:
    return ingest.ingest_runs(
        runs=runs,
        requests=_t(spark, tables_dir, "harvest_requests"),
        listings=_t(spark, tables_dir, "listing_pages"),
        article_pages=_t(spark, tables_dir, "article_pages"),
        feature_store=_store(spark, tables_dir),
        raw_urls=_t(spark, tables_dir, "url_manifests"),
        work=work or new_work_dir(spark, "ingest"),
        **options,
    )


def ingest_crawl(spark: SparkSession, tables_dir: str, run_id: int = 101, work: str | None = None, use_upsert: bool = True) -> DataFrame:
    """The whole ingest job for one crawl run: harvest, extract, merge (or append), export.

    With a ``work`` folder the run builds on those that were finished there, and is not repeated if it is one of them.
    """
    runs = _t(spark, tables_dir, "crawl_runs").filter(F.col("run_id") == run_id)
    return _ingest(spark, tables_dir, runs, work, use_upsert=use_upsert).snapshot


def crawl_backfill(spark: SparkSession, tables_dir: str, work: str | None = None, most: int | None = None) -> DataFrame:
    """What each crawl run added to the store, all runs ingested oldest first.

    With the ``work`` folder of an earlier start, finished runs are skipped; ``most`` limits the runs of this start.
    """
    return _ingest(spark, tables_dir, _t(spark, tables_dir, "crawl_runs"), work, most=most).ledger.select(*ingest.RUN_COUNTS)
