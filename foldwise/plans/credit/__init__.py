"""Jobs for predicting credit card account balances."""
