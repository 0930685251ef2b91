"""The batch jobs by name, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from wordgap.plans import (activity, bitext, corpus, partials, paygap, phrases, posts, realign, reposts,
                           sequences)

JOBS = {
    "first_letter_counts": corpus.first_letter_counts,
    "first_letter_counts_by_language": corpus.first_letter_counts_by_language,
    "corpus_line_counts": corpus.corpus_line_counts,
    "clean_corpus": corpus.clean_corpus,
    "top_words": corpus.top_words,
    "word_counts": corpus.word_counts,
    "sentence_length_histogram": corpus.sentence_length_histogram,
    "number_lines": corpus.number_lines,
    "approx_top_words": corpus.approx_top_words,
    "approx_distinct_words": corpus.approx_distinct_words,
    "align_lines": bitext.align_lines,
    "align_by_line_number": bitext.align_by_line_number,
    "bitext_alignment_check": bitext.bitext_alignment_check,
    "alignable_line_pairs": bitext.alignable_line_pairs,
    "alignment_drop_reasons": bitext.alignment_drop_reasons,
    "translation_pairs": bitext.translation_pairs,
    "translation_pair_counts": bitext.translation_pair_counts,
    "best_translation_per_word": bitext.best_translation_per_word,
    "translation_report_lines": bitext.translation_report_lines,
    "translation_memory": bitext.translation_memory,
    "word_translation_probabilities": bitext.word_translation_probabilities,
    "realign_files": realign.realign_files,
    "phrase_table": phrases.phrase_table,
    "frequent_word_sequences": sequences.frequent_word_sequences,
    "largest_gap_employers": paygap.largest_gap_employers,
    "smallest_gap_employers": paygap.smallest_gap_employers,
    "smallest_nonzero_gap_employers": paygap.smallest_nonzero_gap_employers,
    "overall_mean_gap": paygap.overall_mean_gap,
    "negative_gap_share": paygap.negative_gap_share,
    "pay_gap_summary": paygap.pay_gap_summary,
    "bonus_gap_summary": paygap.bonus_gap_summary,
    "assign_sector": paygap.assign_sector,
    "unassigned_employers": paygap.unassigned_employers,
    "sector_gap_totals": paygap.sector_gap_totals,
    "sector_gap_ranking": paygap.sector_gap_ranking,
    "latest_gap_reports": paygap.latest_gap_reports,
    "gap_report_history": paygap.gap_report_history,
    "sector_gap_by_year": paygap.sector_gap_by_year,
    "employer_gap_change": paygap.employer_gap_change,
    "employer_row_index": paygap.employer_row_index,
    "approx_sector_gap_median": paygap.approx_sector_gap_median,
    "largest_gap_per_sector": paygap.largest_gap_per_sector,
    "negative_gap_share_by_sector": paygap.negative_gap_share_by_sector,
    "quartile_shares_by_sector": paygap.quartile_shares_by_sector,
    "gap_reports_csv_roundtrip": paygap.gap_reports_csv_roundtrip,
    "pay_gap_cube": paygap.pay_gap_cube,
    "gap_filing_record": paygap.gap_filing_record,
    "load_raw_tweets": posts.load_raw_tweets,
    "parse_tweets": posts.parse_tweets,
    "bad_tweet_lines": posts.bad_tweet_lines,
    "dedupe_tweets": posts.dedupe_tweets,
    "raw_line_counts_per_file": posts.raw_line_counts_per_file,
    "tweet_keyword_counts": posts.tweet_keyword_counts,
    "tweet_keyword_counts_lenient": posts.tweet_keyword_counts_lenient,
    "tweet_keyword_counts_sql": posts.tweet_keyword_counts_sql,
    "unique_tweet_keyword_counts": posts.unique_tweet_keyword_counts,
    "tweet_top_words": posts.tweet_top_words,
    "keyword_counts_per_day": posts.keyword_counts_per_day,
    "keyword_users": posts.keyword_users,
    "keyword_post_counts": posts.keyword_post_counts,
    "pronoun_next_words": posts.pronoun_next_words,
    "repost_reach": reposts.repost_reach,
    "repost_influence": reposts.repost_influence,
    "repost_cores": reposts.repost_cores,
    "word_bursts": activity.word_bursts,
    "posting_sessions": activity.posting_sessions,
    "post_volume_hourly": posts.post_volume_hourly,
    "arrival_lag_summary": posts.arrival_lag_summary,
    "merge_partial_counts": partials.merge_partial_counts,
    "bad_partial_count_keys": partials.bad_partial_count_keys,
}
