"""The forecast pipeline: gather evidence, apply the milestone rules, and record the changes."""
