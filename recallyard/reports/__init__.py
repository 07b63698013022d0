"""Reports and audits, implemented as DataFrame transformations.

Throughout this package, `changes` holds typed repair changes, `orders` the latest state of each
repair order, and `enrolments` the latest state of each campaign-vehicle pair.
"""
