"""Operators for checks, points, friendships, the curriculum and campus attendance."""
