"""Gradient descent on squared rating error. Vectors hold a bias, latent factors and, for products, implicit factors."""

import numpy as np

from basketrec.kernels.columns import sum_by
from basketrec.kernels.training import (
    CUSTOMER,
    PRODUCT,
    GradientLearner,
    make_mini_batches,
    sum_by_unique_index,
)

# Standard deviation used to initialize the factors.
_INIT_STD_DEV = 0.1


class FactorLearner(GradientLearner):
    """Biased matrix factorization: predicts the global mean plus both biases plus the dot product of the factors."""

    needs_whole_histories = False

    def start(self, side, ids):
        return np.column_stack(
            [np.zeros(len(ids)), self._centred(side, ids, self.settings.factors)]
        )

    def epoch(self, block, vectors, update_weights, rng):
        for batch in make_mini_batches(len(block.ratings), rng):
            self._step(block, batch, vectors, update_weights, 0)

    def _centred(self, side, ids, width):
        return (self.uniform(side, ids, width) - 0.5) * np.sqrt(12) * _INIT_STD_DEV

    def _step(
        self, block, batch, vectors, update_weights, implicit_term
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one mini-batch update. Return each rating's error and product factors from before the update."""
        width = 1 + self.settings.factors
        index = block.customers[batch], block.products[batch]
        params = [vectors[side][index[side], :width] for side in (CUSTOMER, PRODUCT)]
        # Gradient of the prediction: 1 for the bias, and the opposite side's factors for the factors.
        grads = [params[PRODUCT].copy(), params[CUSTOMER].copy()]
        grads[PRODUCT][:, 1:] += implicit_term
        grads[CUSTOMER][:, 0] = grads[PRODUCT][:, 0] = 1
        interaction = np.einsum(
            "bf,bf->b", grads[CUSTOMER][:, 1:], grads[PRODUCT][:, 1:]
        )
        error = (
            block.ratings[batch]
            - self.mean
            - params[CUSTOMER][:, 0]
            - params[PRODUCT][:, 0]
            - interaction
        )
        sq_norms = [np.einsum("bf,bf->b", grad[:, 1:], grad[:, 1:]) for grad in grads]
        curvature = 2 + sum(sq_norms) + self.settings.reg
        for side, grad in enumerate(grads):
            update = error[:, None] * grad - self.settings.reg * params[side]
            terms = np.column_stack(
                [
                    curvature,
                    np.ones_like(curvature),
                    sq_norms[side] + self.settings.reg,
                    update,
                ]
            )
            updated_ids, sums = sum_by_unique_index(
                index[side], self.settings.learning_rate * terms
            )
            # Damp the step by its effect on the predictions to keep it stable, even when a popular product
            # dominates the batch.
            vectors[side][updated_ids, :width] += sums[:, 3:] / (1 + sums[:, :1])
            update_weights[side][updated_ids] += sums[:, 1:3]
        return error, params[PRODUCT][:, 1:]


class BiasLearner(FactorLearner):
    """Bias-only variant of ``FactorLearner``, where damping and update weights follow from each batch's ID counts."""

    def epoch(self, block, vectors, update_weights, rng):
        rate = np.float32(self.settings.learning_rate)
        reg = np.float32(self.settings.reg)
        batches = make_mini_batches(len(block.ratings), rng)
        per_rating = rate * np.array([2 + reg, 1, reg], np.float32)
        damping, *weight_tables = np.outer(
            per_rating, np.arange(len(batches[0]) + 1)
        ).astype(np.float32)
        biases = [vectors[side][:, 0] for side in (CUSTOMER, PRODUCT)]
        for batch in batches:
            index = block.customers[batch], block.products[batch]
            params = [bias[ids] for bias, ids in zip(biases, index)]
            error = (
                block.ratings[batch] - self.mean - params[CUSTOMER] - params[PRODUCT]
            )
            for side, ids in enumerate(index):
                n_ids = len(biases[side])
                updated_ids = ids if len(ids) < n_ids else slice(None)
                counts = np.bincount(ids, minlength=n_ids)[updated_ids]
                update = np.bincount(ids, rate * (error - reg * params[side]), n_ids)[
                    updated_ids
                ].astype(np.float32)
                biases[side][updated_ids] += update / (1 + damping[counts])
                for total, weight_by_count in zip(
                    update_weights[side].T, weight_tables
                ):
                    total[updated_ids] += weight_by_count[counts]


class ImplicitFactorLearner(FactorLearner):
    """SVD++: adds the summed implicit factors of a customer's n products, divided by sqrt(n), to their factors."""

    needs_whole_histories = True

    def start(self, side, ids):
        width = self.settings.factors * (2 if side == PRODUCT else 1)
        return np.column_stack([np.zeros(len(ids)), self._centred(side, ids, width)])

    def epoch(self, block, vectors, update_weights, rng):
        n_customers = len(vectors[CUSTOMER])
        n_products = len(vectors[PRODUCT])
        implicit_factors = vectors[PRODUCT][:, 1 + self.settings.factors :]
        n_rated = np.bincount(block.customers, minlength=n_customers)[:, None]
        implicit_term = sum_by(
            block.customers, implicit_factors[block.products], n_customers
        ) / np.sqrt(n_rated)

        # Update the implicit factors once per epoch, using gradients accumulated over each customer's ratings.
        per_rating = np.empty(
            (len(block.ratings), 1 + self.settings.factors), np.float32
        )
        for batch in make_mini_batches(len(block.ratings), rng):
            error, factors = self._step(
                block,
                batch,
                vectors,
                update_weights,
                implicit_term[block.customers[batch]],
            )
            per_rating[batch] = np.column_stack(
                [np.einsum("bf,bf->b", factors, factors), error[:, None] * factors]
            )
        per_customer = sum_by(block.customers, per_rating, n_customers)
        terms = np.column_stack(
            [n_rated, per_customer[:, :1], per_customer[:, 1:] / np.sqrt(n_rated)]
        )
        counts, curvature, update = np.hsplit(
            sum_by(block.products, terms[block.customers], n_products), [1, 2]
        )
        rate = self.settings.learning_rate
        decay = self.settings.reg * counts
        implicit_factors += (
            rate
            * (update - decay * implicit_factors)
            / (1 + rate * (curvature + decay))
        )
