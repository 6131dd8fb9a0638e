"""DataFrame transformations used to build the jobs.

``catalog``, ``tax``, ``audit``, ``export``, ``filters``, ``listings`` and ``changes`` contain the
retail business logic. The other modules are general-purpose operators that handle key skew.
"""
