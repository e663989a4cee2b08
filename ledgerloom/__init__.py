"""ledgerloom: incremental accounting-warehouse loading on Spark DataFrames.

Sources are raw extracts (postings, accounts, owners, ledger chart, loans,
payments, landing CSV lines, load bookmarks). Jobs stage them, build
dimensions with stable surrogate keys, load the posting fact, and maintain
balance, history and monthly marts, with data-quality and table-layout jobs
alongside. Every job is a composition of DataFrame operations planned by
Catalyst; only bookmarks, partition lists and counts reach the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
