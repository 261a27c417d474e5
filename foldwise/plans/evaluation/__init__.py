"""Jobs for evaluating models from their logged scores."""
