-- The typed sales with a usable price per square foot, as `rate`.
SELECT *, price / sqft_living AS rate FROM ${priced} WHERE isfinite(sqft_living) AND sqft_living > 0
