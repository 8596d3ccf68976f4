from tests.support import duck, duck_odd, scratch, spark

__all__ = ["duck", "duck_odd", "scratch", "spark"]
