"""Tests for the corpus operators. All text, toxic language and PII generated here is synthetic."""
