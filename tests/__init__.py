"""Tests for centflow."""
