"""Set-based replication of delivery notes between two companies' ERP tables, on Spark.

The library finds the delivery notes a target company lacks, validates them against the
target's masters, translates customer and address keys, assigns gap-free document
numbers, copies each note with its lines, lots, serials and sales orders without
duplicates, recomputes the touched stock balances and reports rejected notes once.
"""
