"""Tests for the versioned warehouse."""
