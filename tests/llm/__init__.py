"""Tests for the corpus operators. All texts, addresses, numbers and chats are synthetic."""
