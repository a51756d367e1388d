"""Tests of the corpus operators. All texts, chat turns and notices in them are made up for the tests."""
