"""Retrieve the policy passages that support a claim decision and generate letters from them."""
