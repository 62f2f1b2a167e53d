"""Models trained on the screener's data: company profiles, premiums, outcomes and next-day activity."""
