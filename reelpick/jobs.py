"""Registry of the jobs exposed by the CLI, in help output order."""

from reelpick.plans import (
    analysis,
    audit,
    content,
    evaluation,
    history,
    loading,
    merging,
    promotion,
    rebuild,
    scoring,
    statistics,
    training,
)
from reelpick.sources import connectors
from reelpick.streaming import charts, ingest, live, monitoring, search_index

JOBS = (
    rebuild.rebuild_all,
    rebuild.rebuild_genre_charts,
    loading.validate_delivery,
    loading.load_delivery,
    loading.load_movies,
    loading.load_ratings,
    loading.load_tags,
    loading.rebuild_search_index,
    merging.merge_movies,
    merging.merge_ratings,
    merging.consolidate,
    connectors.import_table,
    connectors.export_table,
    audit.audit_store,
    audit.list_obsolete_folders,
    analysis.run_sql,
    statistics.publish_statistics,
    statistics.publish_popularity,
    statistics.publish_monthly_counts,
    statistics.add_to_monthly_counts,
    statistics.publish_mean_scores,
    statistics.publish_genre_charts,
    statistics.publish_damped_genre_charts,
    statistics.publish_catalog_genre_charts,
    statistics.publish_monthly_charts,
    statistics.estimate_audiences,
    content.publish_content_neighbors,
    content.publish_genre_neighbors,
    content.publish_tag_neighbors,
    content.publish_plot_neighbors,
    content.publish_new_movie_neighbors,
    content.publish_hybrid_neighbors,
    content.publish_content_user_recs,
    content.publish_hashed_genre_vectors,
    content.publish_genre_vectors,
    content.report_hash_collisions,
    training.recommend_offline,
    training.train_model,
    training.refresh_model,
    training.fold_in_users,
    training.fold_in_movies,
    training.trace_convergence,
    training.split_ratings,
    training.tune_model,
    training.recommend_tuned,
    promotion.promote_model,
    scoring.publish_user_recs,
    scoring.publish_movie_neighbors,
    scoring.publish_approximate_user_recs,
    scoring.publish_approximate_neighbors,
    scoring.publish_serving_recs,
    scoring.predict_rated_pairs,
    evaluation.measure_model_error,
    evaluation.measure_baselines,
    evaluation.predict_holdout,
    evaluation.rank_holdout,
    evaluation.compare_hit_rates,
    evaluation.measure_coverage,
    evaluation.measure_neighbor_drift,
    history.publish_live_neighbors,
    history.publish_live_seen,
    history.publish_seen_movies,
    history.publish_recent_lists,
    history.bootstrap_live_recs,
    history.replay_live_recs,
    history.measure_live_uptake,
    ingest.filter_log,
    ingest.parse_rating_topic,
    ingest.ingest_logged_ratings,
    live.recommend_live,
    live.serve_live,
    live.recommend_live_from_log,
    live.recommend_live_by_content,
    live.emit_candidates,
    live.track_latest_ratings,
    charts.track_movie_statistics,
    charts.track_genre_charts,
    charts.track_daily_charts,
    charts.track_most_rated,
    search_index.index_new_tags,
    monitoring.monitor_throughput,
    monitoring.monitor_model_error,
)
