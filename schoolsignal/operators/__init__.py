"""Analytics operators, implemented as DataFrame transformations.

Operators do not read input paths or the system clock. Parameters are named after the raw table or
upstream operator that supplies them. The session time zone must be UTC; see ``session.configure``.
"""
