"""Test inputs, brute-force reference implementations of the operators, and comparison helpers."""
