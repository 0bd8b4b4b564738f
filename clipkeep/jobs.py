"""Job registry, keyed by name. Each job takes a session and an input folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clipkeep.plans import (
    discovery,
    downloads,
    folder_ledgers,
    folders,
    layouts,
    ledger,
    library,
    links,
    logs,
    merges,
    pages,
    reconcile,
    recovery,
    repair,
    reports,
    reviews,
    roots,
    selectors,
    sync,
)
from clipkeep.streaming import arrivals, sessions
from clipkeep.streaming.downloads import stream_download_rate, stream_pair_downloads
from clipkeep.streaming.folders import stream_watch_folders
from clipkeep.streaming.intake import intake_totals
from clipkeep.streaming.reconcile import stream_reconcile

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        sync.sync_saved_runs,
        discovery.choose_listing_page,
        discovery.discover_videos,
        pages.page_elements,
        pages.listing_link_hits,
        pages.page_flags,
        pages.video_titles,
        pages.download_controls,
        pages.rendered_page_readings,
        pages.confirmation_controls,
        pages.sign_in_controls,
        pages.empty_listing_diagnostics,
        pages.web_page_links,
        selectors.page_selector_hits,
        selectors.selector_yield,
        selectors.custom_selector_hits,
        selectors.path_selector_hits,
        selectors.learn_title_selectors,
        layouts.page_layout_drift,
        layouts.page_layout_clusters,
        links.validate_links,
        links.numbered_work_list,
        links.link_funnel,
        links.url_pattern_verdicts,
        links.resume_stopped_runs,
        reconcile.reconcile_library,
        reconcile.reconcile_saved_pages,
        reconcile.pending_downloads,
        reconcile.match_by_id,
        reconcile.match_by_title,
        reconcile.assign_files_one_to_one,
        recovery.portable_name_matches,
        recovery.similar_name_matches,
        recovery.videos_saved_elsewhere,
        downloads.same_run_skips,
        downloads.verify_downloads,
        reports.run_report,
        reports.backup_coverage,
        reports.stuck_videos,
        reports.shared_file_conflicts,
        reports.orphan_files,
        reviews.match_review_sample,
        reviews.match_rule_precision,
        reviews.learned_match_scores,
        ledger.import_ledger_files,
        ledger.load_ledger_files,
        ledger.update_ledger,
        ledger.pair_downloads_one_to_one,
        ledger.backfill_ledger,
        ledger.audit_ledger,
        ledger.misnoted_ledger_pairs,
        ledger.compact_ledger,
        repair.repair_ledger,
        ledger.follow_renamed_files,
        ledger.ledger_link_groups,
        ledger.ledger_membership_filter,
        folder_ledgers.extend_folder_ledgers,
        logs.load_run_logs,
        folders.scan_media_folders,
        folders.snapshot_folders,
        roots.audit_download_roots,
        folders.folder_diff,
        folders.folder_drift,
        folders.folder_totals,
        folders.duplicate_media_files,
        folders.unfinished_downloads,
        folders.storage_growth,
        folders.approx_file_size_quantiles,
        library.library_changes,
        library.title_collisions,
        library.generic_title_redownloads,
        library.frequent_titles,
        library.approx_distinct_videos,
        merges.ingest_page_snapshots,
        merges.current_video_pages,
        merges.merge_video_catalog,
        merges.refresh_video_catalog,
        merges.merge_file_history,
        arrivals.stream_discover_links,
        arrivals.stream_new_files,
        stream_watch_folders,
        stream_pair_downloads,
        stream_download_rate,
        sessions.stream_visit_sessions,
        stream_reconcile,
        intake_totals,
    )
}
