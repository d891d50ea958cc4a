"""Vectorized Gibbs sampling for a hierarchical Pitman-Yor process, as a Chinese restaurant franchise (Teh, 2006).

A restaurant is a context and a dish is a word in that context. Each table adds one customer to the same dish in the
parent restaurant, whose context is one word shorter. Predictions depend only on each dish's customer and table counts,
so those counts are the sampler state, and all customers of a dish are resampled in one step. The weight of `t` tables
for `c` customers is the sum over all such seatings, a generalised Stirling number (Buntine and Hutter, 2010).

A restaurant's dishes are conditionally independent given one auxiliary variable per restaurant and a sample of its
parent's word probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from playlake.llm import arrays

# Table counts are sampled from the exact distribution for up to 2 ** _EXACT_BITS customers.
_EXACT_BITS = 8
# For up to 2 ** _PLAIN_BITS customers the weights can't overflow, so log space isn't needed.
_PLAIN_BITS = 4
_EPSILON = 1e-300
# Log-probability floor: too small to ever be sampled, but far from underflow, which is slow.
_NEVER = -100


def log_stirling(discount: float, size: int) -> np.ndarray:
    """Return log generalised Stirling numbers: entry (c, t) covers all seatings of c customers at t tables."""
    log_weights = np.full((size + 1, size + 1), -np.inf)
    log_weights[1, 1] = 0
    for c in range(1, size):
        log_weights[c + 1, 1 : c + 1] = log_weights[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_weights[c + 1, 2 : c + 2] = np.logaddexp(
            log_weights[c + 1, 2 : c + 2], log_weights[c, 1 : c + 1]
        )
    return log_weights


class PitmanYorPrior:
    """The Pitman-Yor prior shared by all restaurants at one depth."""

    def __init__(self, discount: float, concentration: float):
        self.discount = discount
        self.concentration = concentration
        self._logs = log_stirling(discount, 1 << _EXACT_BITS)
        self._weights = np.exp(log_stirling(discount, 1 << _PLAIN_BITS)).T.copy()

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count `t` with probability proportional to the Stirling number times `rate ** t`."""
        tables = np.minimum(customers, 1)
        multi_customer = np.flatnonzero(customers > 1)
        bit_widths = np.minimum(
            np.frexp(customers[multi_customer] - 1)[1], _EXACT_BITS + 1
        )
        for indices in arrays.group_indices_by_value(bit_widths):
            bits = int(bit_widths[indices[0]])
            dishes = multi_customer[indices]
            counts = customers[dishes].astype(np.int64)
            if bits > _EXACT_BITS:
                tables[dishes] = self._draw_crowded(
                    counts, np.log(rates[dishes] + _EPSILON), rng
                )
            else:
                cdf = self._summed_weights(counts, rates[dishes], bits)
                tables[dishes] = 1 + (cdf < rng.random(len(indices)) * cdf[-1]).sum(
                    axis=0, dtype=np.uint16
                )
        return tables

    def _summed_weights(
        self, counts: np.ndarray, rates: np.ndarray, bits: int
    ) -> np.ndarray:
        """Return the unnormalized CDF over table counts from 1 to 2 ** `bits`, with one column per dish."""
        support = slice(1, (1 << bits) + 1)
        if bits > _PLAIN_BITS:
            logits = self._logs[counts, support] + np.outer(
                np.log(rates + _EPSILON), np.arange(1 << bits)
            )
            return (
                np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), _NEVER))
                .cumsum(axis=1)
                .T
            )
        cdf = self._weights[support].take(counts, axis=1)
        power = 1.0
        for prev_row, row in zip(cdf, cdf[1:]):
            power = power * rates
            row *= power
            row += prev_row
        return cdf

    def _draw_crowded(
        self, counts: np.ndarray, log_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts for large dishes as one plus a binomial with the saddle-point mean and variance.

        The weights are the coefficients of exp(rate * (1 - (1 - x) ** d) / d). Newton's method finds the log odds of
        the x at which the expected customer count equals the observed one.
        """
        d = self.discount
        log_odds = target = np.log(counts) - log_rates
        for _ in range(12):
            log_x = -np.logaddexp(0, -log_odds)
            log_1mx = -np.logaddexp(0, log_odds)
            log_odds = log_odds + (target - log_x + (1 - d) * log_1mx) / (
                1 - d * np.exp(log_x)
            )
        mean = np.exp(log_rates) * -np.expm1(d * log_1mx) / d
        mean_minus_variance = counts * np.exp(log_1mx) / (1 - d * np.exp(log_x))
        trials = np.clip(
            np.round(mean**2 / (mean_minus_variance + 1e-30)) - 1, 1, 1000 * counts
        ).astype(np.int64)
        return np.minimum(
            1 + rng.binomial(trials, np.minimum(mean * (1 - 1 / counts) / trials, 1)),
            counts,
        )


@dataclass(frozen=True)
class DishIndex:
    """Index of a franchise's dishes: *external* dishes first, then the rest by depth and restaurant.

    An external dish is sampled elsewhere and only accumulates customers here. For each depth, `parents` holds each
    dish's parent and `sizes` the number of dishes per restaurant. `dish` maps each entry to its deepest dish.
    """

    dish: np.ndarray
    parents: list[np.ndarray]
    sizes: list[np.ndarray]


def build_dish_index(
    contexts: Sequence[np.ndarray],
    words: np.ndarray,
    min_depth: np.ndarray | int,
    max_depth: np.ndarray | int,
    external_dish: np.ndarray,
) -> tuple[DishIndex, list[np.ndarray]]:
    """Return the dish index and the restaurant context keys for each depth. Numbering is independent of entry order.

    Entry `i` is the hashed word `words[i]` in the restaurants `contexts[depth][i]`, for depths from `min_depth[i]` to
    `max_depth[i]` inclusive. The parent of its shallowest dish is `external_dish[i]`.
    """
    index = DishIndex(external_dish.copy(), [], [])
    context_keys = []
    n_dishes = external_dish.max() + 1
    for depth, keys in enumerate(contexts):
        entries = np.flatnonzero((min_depth <= depth) & (depth <= max_depth))
        representatives, codes = arrays.factorise(keys[entries] ^ words[entries])
        representatives = entries[representatives]
        order, starts = arrays.argsort_runs(keys[representatives])
        representatives = representatives[order]
        dish_ids = np.empty_like(order)
        dish_ids[order] = np.arange(n_dishes, n_dishes := n_dishes + len(order))
        index.parents.append(index.dish[representatives])
        index.sizes.append(np.diff(starts, append=len(order)))
        index.dish[entries] = dish_ids[codes]
        context_keys.append(keys[representatives[starts]])
    return index, context_keys


class Level:
    """The restaurants at one depth. `dishes` is their slice of dish ids, and `restaurant` gives each dish's restaurant.

    If a restaurant is split across tasks, `other_customers` and `other_tables` hold the counts from the other tasks.
    """

    def __init__(self, prior: PitmanYorPrior, sizes: np.ndarray, first_dish: int):
        self.prior = prior
        self.n_restaurants = len(sizes)
        self.restaurant = np.repeat(np.arange(len(sizes)), sizes)
        self.dishes = slice(first_dish, first_dish + len(self.restaurant))
        self.other_customers = self.other_tables = np.zeros(len(sizes))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by restaurant. `values` has one element for every dish in the franchise."""
        return np.bincount(self.restaurant, values[self.dishes], self.n_restaurants)


class _MultiCustomerDishes:
    """The dishes of a level that can have several customers. Most dishes can't, and so need no sampling."""

    def __init__(self, level: Level, max_customers: np.ndarray, parent: np.ndarray):
        local_ids = np.flatnonzero(max_customers[level.dishes] > 1)
        needs_sampling = (
            np.bincount(level.restaurant[local_ids], minlength=level.n_restaurants) > 0
        )
        self.dishes = level.dishes.start + local_ids
        self.restaurants = np.flatnonzero(needs_sampling)
        self.parents = parent[self.dishes]
        self.owners = np.cumsum(needs_sampling)[level.restaurant[local_ids]] - 1
        self.n_alone = level.totals(max_customers == 1)[self.restaurants]


class Franchise:
    """Sampler state for the dishes in `menu`, initialized with one table for each dish that has customers.

    Entry `i` adds `counts[i]` customers to its dish. External dishes have the fixed probabilities `base_probs`.
    """

    def __init__(
        self,
        priors: Sequence[PitmanYorPrior],
        menu: DishIndex,
        counts: np.ndarray,
        base_probs: np.ndarray,
    ):
        self.dish = menu.dish
        self.parent = np.concatenate([np.arange(len(base_probs)), *menu.parents])
        offsets = np.cumsum([len(base_probs), *map(len, menu.parents)])
        self.levels = [
            Level(prior, sizes, offset)
            for prior, sizes, offset in zip(priors, menu.sizes, offsets)
            if len(sizes)
        ]
        self.customers, self.tables = np.bincount(
            self.dish, counts, len(self.parent)
        ), np.zeros(len(self.parent))
        self._chances, max_customers = (
            np.r_[base_probs, self.tables[len(base_probs) :]],
            self.customers.copy(),
        )
        for dishes in (level.dishes for level in reversed(self.levels)):
            self._seat(dishes, np.minimum(self.customers[dishes], 1))
            np.add.at(max_customers, self.parent[dishes], max_customers[dishes].copy())
        self._choices = [
            _MultiCustomerDishes(level, max_customers, self.parent)
            for level in self.levels
        ]

    def above(self) -> np.ndarray:
        """Return the external ancestor dish of each entry."""
        dishes = self.dish
        for _ in self.levels:
            dishes = self.parent[dishes]
        return dishes

    def _seat(self, dishes: slice | np.ndarray, tables: np.ndarray) -> None:
        np.add.at(self.customers, self.parent[dishes], tables - self.tables[dishes])
        self.tables[dishes] = tables

    def sweep(self, rng: np.random.Generator) -> None:
        """Run one Gibbs sweep: sample parent word probabilities top-down, then resample table counts bottom-up."""
        updates = []
        for level, free in zip(self.levels, self._choices):
            d = level.prior.discount
            tables = self.tables[free.dishes]
            fixed_tables = free.n_alone + level.other_tables[free.restaurants]
            n_tables = fixed_tables + np.bincount(free.owners, tables)
            new_table_rate = d * rng.standard_gamma(
                level.prior.concentration / d + n_tables
            )
            rates = new_table_rate[free.owners] * self._chances[free.parents]
            updates.append((level.prior, free.dishes, rates))
            if level is not self.levels[-1]:
                # Approximate a word's mass, over its existing and future tables, with a moment-matched gamma.
                mean = self.customers[free.dishes] - d * tables + rates
                scale = 1 - d * rates / mean
                mass = scale * rng.standard_gamma(mean / scale)
                other_mass = np.maximum(
                    new_table_rate - np.bincount(free.owners, rates), _EPSILON
                )
                other_mass += (
                    free.n_alone
                    + level.other_customers[free.restaurants]
                    - d * fixed_tables
                )
                self._chances[free.dishes] = (
                    mass / (other_mass + np.bincount(free.owners, mass))[free.owners]
                )
        for prior, dishes, rates in reversed(updates):
            self._seat(dishes, prior.draw_tables(self.customers[dishes], rates, rng))

    def predictive(self) -> np.ndarray:
        """Return each entry's current predictive probability, assuming no restaurant is split across tasks."""
        probs = self._chances
        for level in self.levels:
            d = level.prior.discount
            theta = level.prior.concentration
            dishes = level.dishes
            weights = (theta + d * level.totals(self.tables))[level.restaurant] * probs[
                self.parent[dishes]
            ]
            weights += self.customers[dishes] - d * self.tables[dishes]
            probs[dishes] = (
                weights / (theta + level.totals(self.customers))[level.restaurant]
            )
        return probs[self.dish]
