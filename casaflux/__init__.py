"""casaflux: Spark jobs that flatten, check and analyse holiday-rental search responses.

The library starts from search responses that a crawler has already stored. It turns them
into a typed listings table, checks each feed for gaps and failures, exports the table in the
formats downstream systems expect, and runs market, valuation, advertiser and review analyses
on it. Every job is a plain DataFrame transformation, so Catalyst plans and Spark distributes it.
"""

__version__ = "0.1.0"
