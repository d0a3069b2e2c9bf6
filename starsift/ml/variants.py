"""Define classifier variants for a hyperparameter sweep and fit them with shared computation."""

from ast import literal_eval
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, fields
from functools import cache
from typing import Any, Protocol

from pyspark.ml import Estimator
from pyspark.ml.param import Params

from starsift.ml.blocks import training_blocks
from starsift.ml.dataset import Dataset
from starsift.ml.linear import (
    LinearClassifier,
    LinearSvm,
    LogisticRegression,
    start_fits,
)
from starsift.ml.models import MllibModel, SentimentModel
from starsift.ml.naive_bayes import NaiveBayes, term_totals

_FAMILIES = {
    family.__name__: family for family in (LogisticRegression, LinearSvm, NaiveBayes)
}


class Classifier(Protocol):
    """An estimator that fits a model on a prepared dataset split."""

    def fit(self, data: Dataset) -> SentimentModel: ...


@dataclass(frozen=True)
class Variant:
    """A named starsift or `pyspark.ml` classifier, with the params and tags to log for its run."""

    name: str
    classifier: Classifier | Estimator
    params: Mapping[str, Any] = field(default_factory=dict)
    tags: Mapping[str, Any] = field(default_factory=dict)

    @property
    def settings(self) -> dict[str, Any]:
        """The classifier's `family` and hyperparameters, as read by `classifier_from_tags`."""
        family = type(self.classifier)
        if family in _FAMILIES.values():
            return {"family": family.__name__, **asdict(self.classifier)}
        return {
            "family": f"{family.__module__}.{family.__name__}",
            "recipe": self.recipe,
        }

    @property
    def recipe(self) -> str:
        """A canonical string for the variant's settings that is stable across processes."""
        return f"{_format_settings(self.classifier)} {sorted(self.params.items())}"


def settings_from_tags(settings_class: type, tags: Mapping[str, str]) -> Any:
    """Build a settings dataclass by parsing each field from a run's string-valued tags."""
    values = {
        setting.name: (
            tags[setting.name]
            if setting.type is str
            else literal_eval(tags[setting.name])
        )
        for setting in fields(settings_class)
    }
    return settings_class(**values)


def classifier_from_tags(tags: Mapping[str, str]) -> Classifier:
    """Rebuild a classifier from the `Variant.settings` logged in a run's tags."""
    if tags.get("family") not in _FAMILIES:
        raise ValueError(
            f"Cannot rebuild a classifier of the family {tags.get('family')}"
        )
    return settings_from_tags(_FAMILIES[tags["family"]], tags)


def _format_settings(value: Any) -> str:
    # An MLlib estimator's repr is a random UID, which would never match that of an earlier run.
    if not isinstance(value, Params):
        return repr(value)
    formatted_params = (
        f"{key.name}={_format_settings(item)}"
        for key, item in value.extractParamMap().items()
    )
    return f"{type(value).__name__}({', '.join(sorted(formatted_params))})"


# The standard sweep: each variant name maps to the value of its one tuned hyperparameter.
_LOGISTIC_C = {"LR_C1": 1.0, "LR_C5": 5.0, "LR_C10": 10.0}
_SVM_C = {
    "SVM_OVR_C01": 0.1,
    "SVM_OVR_C1": 1.0,
    "SVM_OVR_C10": 10.0,
    "SVM_OVR_C50": 50.0,
}
_BAYES_ALPHA = {
    "NB_alpha1": 1.0,
    "NB_alpha05": 0.5,
    "NB_alpha02": 0.2,
    "NB_alpha2": 2.0,
}

LOGISTIC_VARIANTS = tuple(
    Variant(name, LogisticRegression(c, balanced=True), {"C": c})
    for name, c in _LOGISTIC_C.items()
)
SVM_VARIANTS = tuple(
    Variant(name, LinearSvm(c), {"C": c}) for name, c in _SVM_C.items()
)
BAYES_VARIANTS = tuple(
    Variant(name, NaiveBayes(alpha), {"alpha": alpha})
    for name, alpha in _BAYES_ALPHA.items()
)
STANDARD_VARIANTS = LOGISTIC_VARIANTS + SVM_VARIANTS + BAYES_VARIANTS
VARIANTS_BY_NAME = {variant.name: variant for variant in STANDARD_VARIANTS}


def fit_variants(
    variants: Sequence[Variant],
    data: Dataset,
    on_start: Callable[[Variant], None] = lambda variant: None,
) -> Iterator[tuple[str, SentimentModel]]:
    """Yield each variant's name and model as soon as it is fitted.

    Naive Bayes variants share one aggregation. Linear variants run last and share their passes over
    the data. If there are any linear variants, both kinds use the same cached training blocks.
    """
    linear_variants = [
        variant
        for variant in variants
        if isinstance(variant.classifier, LinearClassifier)
    ]
    with training_blocks(data) if linear_variants else nullcontext() as blocks:
        # Set up the linear fits first, before scoring jobs for other variants compete for cores.
        linear_classifiers = {
            variant.name: variant.classifier for variant in linear_variants
        }
        linear_models = (
            start_fits(linear_classifiers, data, blocks) if linear_variants else ()
        )
        get_term_totals = cache(lambda: term_totals(data, blocks))
        for variant in variants:
            classifier = variant.classifier
            if isinstance(classifier, LinearClassifier):
                continue
            on_start(variant)
            if isinstance(classifier, NaiveBayes):
                yield variant.name, classifier.fit(data, get_term_totals())
            elif isinstance(classifier, Estimator):
                yield variant.name, MllibModel.fit(classifier, data)
            else:
                yield variant.name, classifier.fit(data)

        for variant in linear_variants:
            on_start(variant)
        yield from linear_models
