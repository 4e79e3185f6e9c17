"""DataFrame -> DataFrame operators of the classifier."""

from nbflow.operators.evaluation import (
    class_metrics,
    classification_report,
    confusion_counts,
    confusion_matrix,
    macro_average,
    micro_average,
)
from nbflow.operators.model import (
    NaiveBayesModel,
    candidate_terms,
    class_denominators,
    class_doc_counts,
    class_priors,
    class_token_counts,
    token_frequencies,
    token_likelihoods,
    token_occurrences,
    train,
    unseen_likelihoods,
)
from nbflow.operators.scoring import (
    class_posteriors,
    predict,
    score_documents,
    top_k_candidates,
)

__all__ = [
    "NaiveBayesModel",
    "candidate_terms",
    "class_denominators",
    "class_doc_counts",
    "class_metrics",
    "class_posteriors",
    "class_priors",
    "class_token_counts",
    "classification_report",
    "confusion_counts",
    "confusion_matrix",
    "macro_average",
    "micro_average",
    "predict",
    "score_documents",
    "token_frequencies",
    "token_likelihoods",
    "token_occurrences",
    "top_k_candidates",
    "train",
    "unseen_likelihoods",
]
