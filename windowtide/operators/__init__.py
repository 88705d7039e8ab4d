"""DataFrame -> DataFrame operators.

``samples``    counted samples: null filtering, copy removal, epoch times
``aggregates`` partial sums, exact means, merging stored partials
``windows``    hopping, clipped hopping and tumbling window means
``clocks``     per-partition event-time clocks in arrival order
``lateness``   grace admission, refire labels and revisions
``watermarks`` running and idle-aware watermarks
``records``    validation, quarantine and decoding of raw topic records
``results``    decoding, redelivery and upsert of published window results
"""
