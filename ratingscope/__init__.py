"""ratingscope: ratings analytics and collaborative filtering on Spark.

Raw rating dumps and title catalogs become clean tables; rating-form submissions become new
users' training rows; an alternating-least-squares model ranks unseen, detailed titles for every
submitting session at once; and a time-split evaluation compares the model with a most-popular
baseline.  Every step is a DataFrame operator built on Spark SQL and MLlib.
"""

__version__ = "0.1.0"
