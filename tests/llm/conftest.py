from hypothesis import HealthCheck, settings

# These property tests check correctness only. Deadlines would be flaky under load or on first import.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
