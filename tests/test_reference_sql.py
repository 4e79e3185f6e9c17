"""Each job against its reference SQL, on the small tables and on the
deliberately dirty copy (nulls, repeated rows and keys)."""

import os

import pytest

from comparison import compare
from nbflow.plans import corpus_jobs, feedback_jobs, incoming_jobs, model_jobs, prediction_jobs, saved_jobs, stage_jobs
from nbflow.plans.reference_sql import REFERENCE_SQL
from nbflow.streaming import feed_jobs

JOBS = {
    "scan_documents": corpus_jobs.scan_documents,
    "scan_lines": corpus_jobs.scan_lines,
    "label_from_path": corpus_jobs.label_from_path,
    "tokenize": corpus_jobs.tokenize,
    "count_class_lines_raw": corpus_jobs.count_class_lines_raw,
    "validate_corpus_files": corpus_jobs.validate_corpus_files,
    "label_collision_audit": corpus_jobs.label_collision_audit,
    "corpus_class_balance": corpus_jobs.corpus_class_balance,
    "cumulative_class_counts_by_month": corpus_jobs.cumulative_class_counts_by_month,
    "count_class_documents": stage_jobs.count_class_documents,
    "count_class_tokens": stage_jobs.count_class_tokens,
    "class_priors": model_jobs.class_priors,
    "class_denominators": model_jobs.class_denominators,
    "token_likelihoods": model_jobs.token_likelihoods,
    "unseen_likelihoods": model_jobs.unseen_likelihoods,
    "top_tokens_per_class": model_jobs.top_tokens_per_class,
    "most_informative_tokens": model_jobs.most_informative_tokens,
    "class_token_overlap": model_jobs.class_token_overlap,
    "score_documents": prediction_jobs.score_documents,
    "classify_test_documents": prediction_jobs.classify_test_documents,
    "train_predict_evaluate": stage_jobs.train_predict_evaluate,
    "confusion_counts": prediction_jobs.confusion_counts,
    "confusion_matrix": prediction_jobs.confusion_matrix,
    "top_k_candidates": prediction_jobs.top_k_candidates,
    "prediction_margin": prediction_jobs.prediction_margin,
    "class_posteriors": prediction_jobs.class_posteriors,
    "misclassified_documents": prediction_jobs.misclassified_documents,
    "class_confusion_pairs": prediction_jobs.class_confusion_pairs,
    "accuracy_by_length": prediction_jobs.accuracy_by_length,
    "class_report_by_subtree": prediction_jobs.class_report_by_subtree,
    "prepare_test_documents": stage_jobs.prepare_test_documents,
    "validate_saved_model": saved_jobs.validate_saved_model,
    "load_saved_token_counts": saved_jobs.load_saved_token_counts,
    "saved_model_consistency": saved_jobs.saved_model_consistency,
    "predict_with_saved_model": saved_jobs.predict_with_saved_model,
    "evaluate_saved_model_on_test": saved_jobs.evaluate_saved_model_on_test,
    "classify_incoming_with_saved_model": saved_jobs.classify_incoming_with_saved_model,
    "dedupe_incoming_docs": feed_jobs.dedupe_incoming_docs,
    "compact_upsert_table": feed_jobs.compact_upsert_table,
    "classify_incoming_stream": feed_jobs.classify_incoming_stream,
    "per_channel_accuracy": incoming_jobs.per_channel_accuracy,
    "daily_online_accuracy": incoming_jobs.daily_online_accuracy,
    "evaluate_incoming_feedback": incoming_jobs.evaluate_incoming_feedback,
    "prediction_drift_by_day": incoming_jobs.prediction_drift_by_day,
    "stream_oov_rate_by_day": incoming_jobs.stream_oov_rate_by_day,
    "incoming_delivery_audit": incoming_jobs.incoming_delivery_audit,
    "validate_prediction_lines": saved_jobs.validate_prediction_lines,
    "load_saved_predictions": saved_jobs.load_saved_predictions,
    "evaluate_saved_predictions": saved_jobs.evaluate_saved_predictions,
    "best_run_per_class": saved_jobs.best_run_per_class,
    "compare_prediction_runs": saved_jobs.compare_prediction_runs,
    "write_stage_tsv": stage_jobs.write_stage_tsv,
    "update_class_counts_incrementally": model_jobs.update_class_counts_incrementally,
    "update_token_counts_incrementally": model_jobs.update_token_counts_incrementally,
    "remove_documents_from_model": model_jobs.remove_documents_from_model,
    "fold_feedback_into_model": model_jobs.fold_feedback_into_model,
    "kfold_cross_validation": prediction_jobs.kfold_cross_validation,
    "learning_curve": prediction_jobs.learning_curve,
    "compare_smoothing_formulas": prediction_jobs.compare_smoothing_formulas,
    "route_incoming_for_review": feedback_jobs.route_incoming_for_review,
    "retrain_without_suspect_files": feedback_jobs.retrain_without_suspect_files,
    "replay_monthly_feedback": feedback_jobs.replay_monthly_feedback,
}


def test_every_reference_sql_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    problems = compare(JOBS[name](spark, tables), REFERENCE_SQL[name], tables)
    assert not problems, problems
