"""Demand, trip duration and fare models, fitted by aggregating valid trips."""
