"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and data layout.

Operators take a *documents* DataFrame with an integer `doc_id` and a string `text`. All of them
follow these conventions, and each documents any additional edge-case handling:

* Null text is treated as empty, and text of any length is processed without truncation.
* IDs may be null or duplicated, and tables may be empty.
* An operator that adds columns overwrites input columns of the same name and preserves the rest.
"""

from skyledger.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
