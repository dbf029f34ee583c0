"""Reference SQL per query name, for checking the Spark jobs against DuckDB.

Queries whose result is approximate, written by a sink or produced by a
stream are checked through the SQL of the exact result they must equal.
"""

from __future__ import annotations

from tomesearch.operators import catalog_sql as c
from tomesearch.operators import ingest_sql as g
from tomesearch.operators import lake_sql as k
from tomesearch.operators import search_sql as s
from tomesearch.plans.queries import SAMPLE_TERM

ORACLE_SQL = {
    "scan_bodies": k.SCAN_BODIES_SQL,
    "scan_headers": k.SCAN_HEADERS_SQL,
    "path_ids": k.PATH_IDS_SQL,
    "discover_ids": k.DISCOVER_IDS_SQL,
    "corpus_tokens": k.CORPUS_TOKENS_SQL,
    "corpus_terms": k.CORPUS_TERMS_SQL,
    "term_frequencies": k.TERM_FREQUENCIES_SQL,
    "custom_index": k.UNICODE_INDEX_SQL,
    "purge_removed_books": k.PURGE_REMOVED_BOOKS_SQL,
    "index_rebuild": k.TERM_FREQUENCIES_SQL,
    "index_json_write": k.TERM_FREQUENCIES_SQL,
    "incremental_index": k.TERM_FREQUENCIES_SQL,
    "index_compaction": k.TERM_FREQUENCIES_SQL,
    "posting_lists": k.POSTING_LISTS_SQL,
    "indexed_ids": k.INDEXED_IDS_SQL,
    "index_stats": k.INDEX_STATS_SQL,
    "index_prefix_write": k.INDEX_PREFIX_WRITE_SQL,
    "index_json_read": k.INDEX_JSON_READ_SQL,
    "index_term_upsert": k.INDEX_TERM_UPSERT_SQL,
    "top_terms": k.TOP_TERMS_SQL,
    "term_lookup": k.term_lookup_sql(SAMPLE_TERM),
    "posting_sample": k.posting_sample_sql(SAMPLE_TERM),
    "stale_index_terms": k.STALE_INDEX_TERMS_SQL,
    "indexable_books": k.INDEXABLE_BOOKS_SQL,
    "lake_inventory_hourly": k.LAKE_INVENTORY_HOURLY_SQL,
    "orphan_files": k.ORPHAN_FILES_SQL,
    "duplicate_bodies": k.DUPLICATE_BODIES_SQL,
    "book_copies": k.BOOK_COPIES_SQL,
    "query_terms": s.QUERY_TERMS_SQL,
    "search_and": s.SEARCH_AND_SQL,
    "search_or": s.SEARCH_OR_SQL,
    "search_scores": s.SEARCH_SCORES_SQL,
    "search_top_k": s.SEARCH_TOP_K_SQL,
    "search_stored_index": s.SEARCH_STORED_INDEX_SQL,
    "search_batch": s.SEARCH_BATCH_SQL,
    "search_enrich": s.SEARCH_BATCH_SQL,
    "search_filtered": s.SEARCH_FILTERED_SQL,
    "search_response": s.SEARCH_RESPONSE_SQL,
    "zero_hit_queries": s.ZERO_HIT_QUERIES_SQL,
    "search_term_coverage": s.SEARCH_TERM_COVERAGE_SQL,
    "top_queries": s.TOP_QUERIES_SQL,
    "query_completions": s.QUERY_COMPLETIONS_SQL,
    "query_volume_hourly": s.QUERY_VOLUME_HOURLY_SQL,
    "signature_reuse_hourly": s.SIGNATURE_REUSE_HOURLY_SQL,
    "header_fields": c.HEADER_FIELDS_SQL,
    "header_fields_strict": c.HEADER_FIELDS_STRICT_SQL,
    "catalog_rows": c.CATALOG_ROWS_SQL,
    "latest_per_book": c.LATEST_PER_BOOK_SQL,
    "catalog_upsert": c.CATALOG_UPSERT_SQL,
    "incremental_catalog": c.INCREMENTAL_CATALOG_SQL,
    "catalog_refresh": c.CATALOG_UPSERT_SQL,
    "upsert_counts": c.UPSERT_COUNTS_SQL,
    "catalog_diff": c.CATALOG_DIFF_SQL,
    "catalog_null_report": c.CATALOG_NULL_REPORT_SQL,
    "catalog_dry_run": c.CATALOG_DRY_RUN_SQL,
    "language_counts": c.LANGUAGE_COUNTS_SQL,
    "author_book_counts": c.AUTHOR_BOOK_COUNTS_SQL,
    "books_by_author": c.BOOKS_BY_AUTHOR_SQL,
    "paths_by_title": c.PATHS_BY_TITLE_SQL,
    "books_by_ids": c.BOOKS_BY_IDS_SQL,
    "payload_fields": c.PAYLOAD_FIELDS_SQL,
    "catalog_from_payloads": c.CATALOG_FROM_PAYLOADS_SQL,
    "catalog_replace": c.CATALOG_REPLACE_SQL,
    "payload_header_mismatch": c.PAYLOAD_HEADER_MISMATCH_SQL,
    "validate_ids": g.VALIDATE_IDS_SQL,
    "pending_ids": g.PENDING_IDS_SQL,
    "ledger_read": g.LEDGER_READ_SQL,
    "ledger_summary": g.LEDGER_SUMMARY_SQL,
    "marker_check": g.MARKER_CHECK_SQL,
    "split_books": g.SPLIT_BOOKS_SQL,
    "ingest_partitions": g.INGEST_PARTITIONS_SQL,
    "ingest_outcomes": g.INGEST_OUTCOMES_SQL,
    "ingest_run": g.INGEST_RUN_SQL,
    "incremental_ingest": g.INCREMENTAL_INGEST_SQL,
    "lake_write": g.LAKE_WRITE_SQL,
    "ledger_append": g.LEDGER_APPEND_SQL,
    "crawler_run_report": g.CRAWLER_RUN_REPORT_SQL,
    "stuck_books": g.STUCK_BOOKS_SQL,
    "fetch_status_hourly": g.FETCH_STATUS_HOURLY_SQL,
}
