"""Job registry for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starforge.plans.feed import drift, gate, history, profile, values
from starforge.plans.ingest import (
    cleaned_files,
    headerless,
    raw_cleaning,
    raw_inspection,
    raw_quoted,
    salvage,
)
from starforge.plans.loading import chain, dimensions, flat, incremental, star
from starforge.plans.maintenance import (
    checks,
    cleanup,
    dates,
    duplicates,
    names,
    namesakes,
    units,
)
from starforge.plans.models import forecasts, imputation, peers, ratings
from starforge.plans.network import collaboration
from starforge.plans.reports import (
    dashboards,
    exports,
    genres,
    people,
    questions,
    returns,
    top_grossing,
)
from starforge.streaming import current, feed, loading

JOBS_BY_TOPIC: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "Delivered files": (
        raw_inspection.preview_raw_files,
        raw_inspection.overflow_value_counts,
        raw_cleaning.raw_line_rejects,
        raw_cleaning.clean_raw_movies,
        raw_quoted.ingest_quoted_fields,
        raw_quoted.raw_loss_report,
        cleaned_files.read_cleaned_files,
        cleaned_files.cleaned_file_audit,
        cleaned_files.type_profile,
        salvage.salvage_wide_lines,
        headerless.headerless_file_load,
    ),
    "Delivered records": (
        values.clean_text,
        values.coerce_measures,
        values.parse_dates,
        values.repair_release_date,
        values.release_year_check,
        profile.null_counts,
        profile.approx_member_counts,
        profile.approx_frequent_members,
        drift.feed_drift_report,
        gate.feed_quality_gate,
        history.movie_version_history,
    ),
    "Loading": (
        flat.flat_table_load,
        star.build_star_schema,
        star.star_append_load,
        star.load_summary,
        dimensions.new_member_review,
        dimensions.dimension_upsert,
        dimensions.date_dimension_upsert,
        dimensions.build_fact,
        incremental.feed_change_report,
        incremental.incremental_dedup,
        incremental.incremental_upsert,
        chain.raw_to_top_grossing,
    ),
    "Maintenance": (
        checks.quality_checks,
        checks.unused_members,
        cleanup.clear_dangling_keys,
        cleanup.prune_unused_members,
        duplicates.fact_compaction,
        duplicates.duplicate_movie_clusters,
        dates.date_key_compaction,
        dates.date_backfill,
        names.merge_name_variants,
        names.similar_person_names,
        names.truncated_company_repair,
        namesakes.split_namesakes,
        units.rescale_miskeyed_amounts,
    ),
    "Reports": (
        top_grossing.top_grossing_movies,
        top_grossing.star_join_losses,
        dashboards.top_grossing_by_period,
        dashboards.genre_average_score,
        dashboards.budget_vs_gross,
        dashboards.company_performance,
        dashboards.person_trends,
        dashboards.dashboard_refresh,
        dashboards.dashboard_cube,
        genres.genre_score_trend,
        genres.approx_measure_quantiles,
        genres.approx_people_by_period,
        returns.budget_band_returns,
        returns.budget_gross_fit,
        returns.return_outliers,
        returns.company_market_share,
        people.director_star_pairs,
        people.prior_track_record,
    ),
    "Other tools": (
        questions.warehouse_sql_questions,
        exports.star_wide_table,
        exports.star_csv_export,
        exports.database_star_export,
        exports.database_flat_export,
        exports.federated_top_grossing,
    ),
    "Network of people": (
        collaboration.collaboration_groups,
        collaboration.collaboration_distance,
        collaboration.person_influence,
    ),
    "Models": (
        forecasts.gross_forecast,
        forecasts.profit_classifier,
        imputation.budget_imputation,
        ratings.director_star_effects,
        peers.comparable_movies,
        peers.movie_segments,
    ),
    "Streams": (
        loading.stream_raw_ingest,
        loading.stream_star_load,
        feed.stream_dedup_feed,
        feed.stream_load_monitor,
        current.stream_latest_movies,
        current.stream_company_totals,
        current.stream_top_grossing,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
