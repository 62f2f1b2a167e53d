SELECT symbol FROM liquidity
