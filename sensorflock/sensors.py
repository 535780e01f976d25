"""Feature columns, dataset names and class labels for room and road sensors."""

# Feature columns, in the order of a model's feature vector.
ROOM_FEATURES = ("temperature", "humidity", "light", "co2", "humidity_ratio")
ROAD_FEATURES = ("avg_measured_time", "avg_speed", "vehicle_count")

# Ground-truth label. Used to evaluate predictions, never as a clustering feature.
ROOM_LABEL = "occupancy"

# Room readings are split into one training set and two held-out test sets.
TRAIN = "train"
TEST_SETS = ("test1", "test2")
DATASETS = (TRAIN, *TEST_SETS)

# Display names and plot colors, indexed by cluster id.
ROOM_CLASSES = ("Not Occupied", "Occupied")
ROOM_COLORS = ("red", "green")
ROAD_CLASSES = ("No Traffic", "Traffic")
ROAD_COLORS = ("green", "red")
OCCUPIED = 1
CONGESTED = 1

# Topic for live room readings.
READINGS_TOPIC = "test"
