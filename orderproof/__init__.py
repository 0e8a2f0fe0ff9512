"""orderproof: decide whether order-to-payment data is fit to publish.

Loads raw customer, product, order, item and payment feeds, types and
deduplicates them, evaluates severity-ranked quality rules and data-contract
clauses, reconciles payments against order totals, builds analytical marts
that separate Ready records from those needing review, and reports KPIs, a
quality score and a publication verdict. Every step is a Spark DataFrame
plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
