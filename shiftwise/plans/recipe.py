"""Model configuration and the registry of built-in classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from shiftwise.operators.bayes import BayesLearner
from shiftwise.operators.boosting import BoostingLearner
from shiftwise.operators.committees import VotingLearner
from shiftwise.operators.forest import ForestLearner
from shiftwise.operators.linear import CalibratedLearner, LogisticLearner
from shiftwise.operators.neighbours import NeighbourLearner
from shiftwise.operators.newton import Objective, squared_error, squared_hinge
from shiftwise.operators.selection import ALL, IMPORTANCE_BOOSTING, BlendedScorer
from shiftwise.operators.subsets import Learner

LEARNERS: dict[str, Learner] = {
    "lr": LogisticLearner(Objective(cost=0.1, l2=1.0, penalize_intercept=True)),
    "lr_elastic": LogisticLearner(Objective(l1=0.7, l2=0.3)),
    "svm_calib": CalibratedLearner(
        Objective(squared_hinge, cost=0.005, l2=1.0, penalize_intercept=True), n_folds=5
    ),
    "ridge": CalibratedLearner(Objective(squared_error, l2=2.0), n_folds=3),
    "gnb": BayesLearner(),
    "rf": ForestLearner(),
    "xgb": BoostingLearner(),
    "knn": NeighbourLearner(),
}
ENSEMBLES = ("voting", "stacking")
DEFAULT_VOTERS = ("lr", "svm_calib", "xgb")
REDUCERS = (
    "ensemble_spca",
    "spca",
    "pca",
    "baseline_select",
    "poly_pca",
    "fa",
    "umap",
    "none",
)
THRESHOLD_RULES = ("prior", "balanced_accuracy")


def comma_list(values: str | Sequence) -> tuple:
    """Convert a sequence to a tuple, or split a comma-separated string into a tuple of trimmed, non-empty items."""
    return (
        tuple(filter(None, map(str.strip, values.split(","))))
        if isinstance(values, str)
        else tuple(values)
    )


@dataclass(frozen=True)
class Recipe:
    """Model configuration, validated on construction so invalid settings fail before any job starts.

    Attributes:
        dim_method: One of ``REDUCERS``.
        clf_method: A name in ``LEARNERS`` or ``ENSEMBLES``.
        voters: The ensemble's base classifiers, as a sequence of names or a comma-separated string. As a voter,
            ``voting`` is the mean of ``DEFAULT_VOTERS``.
        voting_weights: One weight per voter for ``voting``. Defaults to equal weights.
        spca_k: The number of features kept by feature selection, or ``"all"``.
        n_components: The number of output dimensions of the projection.
        ens_l1_c: The inverse L1 penalty of the blended selector's logistic scorer.
        ens_mi_k: The number of neighbours for the blended selector's mutual information scorer.
        ens_boosting: The boosting model used by the blended selector's gain scorer.
        coral: Whether to align the classifier's training rows to the cross-domain covariance (CORAL).
        threshold: ``"prior"`` matches the predicted positive rate to that of the training labels.
            ``"balanced_accuracy"`` maximizes that metric on out-of-fold scores. A number sets a fixed threshold.
        learners: Additional classifiers by name, or overrides for the built-in ones.
    """

    dim_method: str = "ensemble_spca"
    clf_method: str = "stacking"
    voters: str | Sequence[str] = DEFAULT_VOTERS
    voting_weights: str | Sequence[float] | None = None
    spca_k: int | str = 3000
    n_components: int = 120
    seed: int = 42
    ens_l1_c: float = 1.0
    ens_mi_k: int = 3
    ens_boosting: BoostingLearner = IMPORTANCE_BOOSTING
    coral: bool = False
    threshold: str | float = "prior"
    learners: Mapping[str, Learner] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "voters", comma_list(self.voters))
        if self.voting_weights is not None:
            object.__setattr__(
                self,
                "voting_weights",
                tuple(map(float, comma_list(self.voting_weights))),
            )
        if self.spca_k != ALL:
            object.__setattr__(self, "spca_k", int(self.spca_k))

        learner_names = [*LEARNERS, *self.learners]
        _validate_choice("reducer", self.dim_method, REDUCERS)
        _validate_choice("classifier", self.clf_method, [*learner_names, *ENSEMBLES])
        for voter in self.voters:
            if voter == "stacking":
                raise ValueError(f"'{voter}' combines voters and cannot be one itself")
            _validate_choice("voter", voter, [*learner_names, "voting"])
        if isinstance(self.threshold, str):
            _validate_choice("threshold rule", self.threshold, THRESHOLD_RULES)
        if self.threshold == "balanced_accuracy":
            self.require_validatable()
        if not self.voters or len(set(self.voters)) < len(self.voters):
            raise ValueError("Name at least one voter, and none twice")
        if (weights := self.voting_weights) is not None:
            if (
                len(weights) != len(self.voters)
                or min(weights) < 0
                or sum(weights) <= 0
            ):
                raise ValueError("Give one non-negative weight per voter, not all zero")
        if (
            min(
                self.n_components,
                self.ens_mi_k,
                self.ens_l1_c,
                1 if self.spca_k == ALL else self.spca_k,
            )
            <= 0
        ):
            raise ValueError("Sizes and penalties must be positive")

    def require_validatable(self) -> None:
        """Raise if cross-validation on the training rows alone would evaluate a different model than this recipe's."""
        if self.coral:
            raise ValueError(
                "Validation never sees the cross domain, so it cannot measure a recipe with coral"
            )

    @property
    def members(self) -> tuple[str, ...]:
        """The names of the base classifiers to train."""
        return self.voters if self.clf_method in ENSEMBLES else (self.clf_method,)

    @property
    def blended_scorer(self) -> BlendedScorer:
        return BlendedScorer(
            self.ens_l1_c, self.ens_mi_k, replace(self.ens_boosting, seed=self.seed)
        )

    @property
    def selection_key(self) -> tuple:
        """Cache key shared by recipes with the same feature selection settings."""
        return self.dim_method, self.spca_k, self.blended_scorer

    @property
    def reducer_key(self) -> tuple:
        """Key shared by recipes whose classifiers receive the same inputs."""
        return *self.selection_key, self.n_components

    def learner(self, name: str) -> Learner:
        """Return the named learner, configured with this recipe's random seed."""
        if name == "voting":
            return VotingLearner(
                tuple((voter, self.learner(voter)) for voter in DEFAULT_VOTERS)
            )
        learner = self.learners.get(name) or LEARNERS[name]
        return replace(learner, seed=self.seed) if hasattr(learner, "seed") else learner


def _validate_choice(setting: str, name: str, choices: Sequence[str]) -> None:
    if name not in choices:
        raise ValueError(
            f"Unknown {setting} '{name}'; choose from {', '.join(choices)}"
        )
