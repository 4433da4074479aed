"""Logistic model that classifies page elements as content or boilerplate, using ``Page.features``.

No single feature is decisive: a class token such as "related" is outweighed when its element continues the text.
Training on labelled pages updates the initial weights and adds weights for previously unseen tokens.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np


def _expand_weights(pattern: str, names: str, weight: float) -> dict[str, float]:
    return dict.fromkeys(map(pattern.format, names.split()), weight)


# Each feature's contribution to the log odds of content, before any training.
INITIAL_WEIGHTS = {
    "element": 3,
    "prose": 3,
    "within a sentence": 4,
    "beside paragraphs": 1.25,
    "among paragraphs": 0.75,
    "holds paragraphs": 1.5,
    "holds most words": 4,
    "holds most words and the headline": 9,
    "holds nearly all words": 3.5,
    "mostly links": -1.5,
    "list of links": -3,
    "article in an article": -10,
    **_expand_weights("<{}>", "section table tbody td th tr", 2),
    **_expand_weights("<{}>", "form", -7),
    **_expand_weights("<{}>", "aside dialog footer header menu nav", -20),
    **_expand_weights(
        ".{}",
        "article container content entry layout main page post story wrap wrapper",
        1,
    ),
    **_expand_weights(
        ".{}",
        "alert discussion foot header rail related replies reply responses share side social widget",
        -5.5,
    ),
    **_expand_weights(
        ".{}",
        "aside banner breadcrumb breadcrumbs complementary contentinfo copyright dialog footer login masthead menu "
        "modal nav navbar navigation newsletter notice pagination popup promo sharing sidebar signup subscribe "
        "toolbar topbar trending",
        -10,
    ),
    **_expand_weights(
        ".{}",
        "ad ads adsbygoogle advert advertisement advertising adverts comment comments consent cookie cookies disqus "
        "gdpr sponsor sponsored",
        -13,
    ),
}

_PRIOR_VARIANCE = 4.0
_STEPS = 300
_STEP_SIZE = 1.0


@dataclass(frozen=True)
class BoilerplateModel:
    weights: Mapping[str, float] = field(default_factory=INITIAL_WEIGHTS.copy)

    def doubts(self, features: Sequence[str]) -> bool:
        return sum(self.weights.get(feature, 0) for feature in features) < 0


def fit_boilerplate_model(
    examples: Sequence[tuple[Sequence[str], int, int]],
) -> BoilerplateModel:
    """Fit maximum a posteriori weights from (features, content count, total count) examples.

    Uses a Gaussian prior centred on the initial weights, and gradient ascent with per-feature AdaGrad step sizes.
    """
    feature_names = sorted(
        {
            *INITIAL_WEIGHTS,
            *(feature for features, *_ in examples for feature in features),
        }
    )
    feature_index = {name: i for i, name in enumerate(feature_names)}
    rows = np.array(
        [row for row, (features, *_) in enumerate(examples) for _ in features], int
    )
    columns = np.array(
        [feature_index[feature] for features, *_ in examples for feature in features],
        int,
    )
    content_counts, total_counts = (
        np.array([counts for _, *counts in examples], float).reshape(-1, 2).T
    )

    prior_mean = np.array(
        [INITIAL_WEIGHTS.get(name, 0) for name in feature_names], float
    )
    weights = prior_mean.copy()
    squared_gradient_sum = np.ones(len(feature_names))
    for _ in range(_STEPS):
        expected = (
            total_counts
            * (1 + np.tanh(np.bincount(rows, weights[columns], len(total_counts)) / 2))
            / 2
        )
        gradient = (
            np.bincount(columns, (content_counts - expected)[rows], len(feature_names))
            - (weights - prior_mean) / _PRIOR_VARIANCE
        )
        squared_gradient_sum += gradient**2
        weights += _STEP_SIZE * gradient / np.sqrt(squared_gradient_sum)
    return BoilerplateModel(dict(zip(feature_names, weights.tolist())))
