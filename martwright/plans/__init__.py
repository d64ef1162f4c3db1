"""Logical plans for the mart: cleaned dimensions and facts, revenue rules, and reporting views."""
