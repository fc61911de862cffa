"""Tests of the corpus operators against reference implementations and on edge cases."""
