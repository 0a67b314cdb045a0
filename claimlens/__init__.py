"""claimlens: claims-fraud analytics on Spark DataFrames.

The package turns three raw feeds of an insurer (identity extracts, a payment
ledger and landed web-log lines) into cleaned silver tables, fraud detectors,
claimant scores and gold reporting marts.  Every operator is a plain function
from DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans and optimises the whole job.
"""

__version__ = "0.1.0"
