"""Registry of batch jobs that can be run by name. Each takes a SparkSession and a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starshelf.models import (
    biases,
    catalog_prior,
    graph,
    recommendations,
    segments,
    similarity,
    suspicion,
)
from starshelf.plans import (
    book_loads,
    changes,
    database_jobs,
    incremental,
    layouts,
    rating_loads,
    references,
    runs,
)
from starshelf.quality import audit, csv_checks, duplicates, incoming, matching, stored
from starshelf.reports import (
    catalog,
    dashboard,
    estimates,
    flat,
    leaderboards,
    profiles,
    rankings,
    rollups,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Trial loads": [
        runs.create_warehouse,
        runs.warehouse_build,
        runs.warehouse_refresh,
        book_loads.load_books_sample,
        book_loads.load_books,
        book_loads.load_books_audit,
        rating_loads.load_ratings,
        rating_loads.load_ratings_audit,
        rating_loads.ratings_quarantine,
        changes.ratings_merge_summary,
        changes.rating_history,
        changes.facts_as_of,
        changes.books_ignored_changes,
        incremental.book_stats_incremental,
        layouts.cluster_facts_by_book,
        layouts.cluster_facts_by_user,
        layouts.warehouse_lookup,
        references.enforce_book_references,
        database_jobs.database_append,
        database_jobs.database_report,
    ],
    "Quality checks": [
        stored.books_quality_report,
        stored.ratings_quality_report,
        audit.stored_offenders,
        audit.warehouse_profile,
        csv_checks.csv_header_drift,
        csv_checks.read_books_csv,
        csv_checks.read_ratings_csv,
        incoming.books_duplicate_ids,
        incoming.ratings_duplicate_keys,
        incoming.ratings_out_of_range,
        incoming.ratings_constraint_gate,
        matching.ratings_match_count,
        matching.ratings_busiest_books,
        matching.source_id_conflicts,
        matching.orphan_ratings,
        matching.catalog_fact_reconciliation,
        duplicates.near_duplicate_books,
        duplicates.edition_clusters,
    ],
    "Reports": [
        rankings.fact_bayesian_top,
        rankings.bayesian_prior_sweep,
        rankings.leaderboard_movement,
        catalog.catalog_bayesian_top,
        catalog.bayesian_full_ranking,
        catalog.top_authors,
        catalog.top_rated,
        catalog.most_popular,
        catalog.catalog_histogram,
        catalog.yearly_trend,
        catalog.earliest_years,
        leaderboards.most_rated_books,
        leaderboards.top_books_per_language,
        leaderboards.most_active_users,
        leaderboards.rating_distribution,
        dashboard.dashboard_table_counts,
        dashboard.dashboard_top_books,
        dashboard.dashboard_distribution,
        dashboard.dashboard_active_users,
        dashboard.dashboard_export,
        flat.export_ratings_flat,
        profiles.book_rating_profile,
        profiles.user_rating_profile,
        profiles.popularity_deciles,
        rollups.author_fact_stats,
        rollups.work_rating_rollup,
        rollups.ratings_by_language_decade,
        estimates.approx_author_readers,
        estimates.approx_load_cardinalities,
        estimates.approx_activity_quantiles,
        estimates.approx_heavy_hitters,
        estimates.sample_ratings_stratified,
    ],
    "Models": [
        similarity.similar_books,
        similarity.approx_audience_overlap,
        graph.book_graph_rank,
        graph.rating_graph_components,
        biases.debiased_book_scores,
        biases.predict_ratings,
        catalog_prior.predict_catalog_rating,
        recommendations.recommend_books,
        segments.user_segments,
        suspicion.suspicious_raters,
        suspicion.trusted_bayesian_top,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
