"""Tests for the corpus operators. All texts, hosts and toxic language samples are synthetic."""
