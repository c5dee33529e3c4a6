"""catalink: Spark jobs for a catalogue of nested JSON records that link to one another.

Landed listing pages and detail fetches are validated and upserted into a raw
keyed table, normalised into dimension, bridge and edge tables, checked for
quality, summarised into marts and tag statistics, searched for the longest
stage-advancing chains in the link graph, served as listing, lookup and tree
queries, and published to serving tables - all as DataFrame operators.
"""

__version__ = "0.1.0"
